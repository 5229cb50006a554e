"""DataFrame operators of the staging load: lineage, typing, validation, stage state."""
