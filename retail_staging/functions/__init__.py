"""Column-expression helpers: type conversion, validation and hashed draws."""
