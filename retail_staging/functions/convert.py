"""Column expressions that convert staged text to the staging types.

Everything here is a built-in Spark expression, so conversion runs inside
whole-stage code generation.  Each converter returns the typed value and a
reason code that is NULL for a good field:

* ``number``: an integer or decimal field that is not an optional sign, digits
  and an optional point followed by digits;
* ``range``: such a number that, rounded half away from zero, falls outside
  64 bits (integers) or has more than ``p - 2`` integer digits (decimal(p,2));
* ``date``: not a valid ``yyyy-MM-dd`` calendar date;
* ``length``: text with more characters (code points) than the column limit.

Null tokens and missing fields are NULL and never bad.
"""

from __future__ import annotations

from pyspark.sql import Column as SparkColumn
from pyspark.sql import functions as F

from retail_staging import specs
from retail_staging.specs import Column, TableSpec

# A plain decimal number: optional sign, digits, optional point and digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# The shape of a yyyy-MM-dd date; the calendar check is done by try_to_date.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def null_tokens(col: SparkColumn, tokens: tuple[str, ...] = specs.NULL_TOKENS) -> SparkColumn:
    """Map the exact null tokens to NULL; any other text is kept byte for byte."""
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def _parse(col: SparkColumn, column: Column) -> tuple[SparkColumn, SparkColumn]:
    """``(value, syntax_ok)`` for a null-normalized text column: the parse before range checks."""
    if column.kind == specs.LONG:
        # Plain integers cast straight to bigint (NULL beyond 64 bits); only a value with a
        # fraction goes through decimal(38,0), which rounds half away from zero.
        value = F.when(~col.contains("."), col.try_cast("bigint")).otherwise(
            col.try_cast("decimal(38,0)").try_cast("bigint")
        )
        return value, col.rlike(NUMBER_PATTERN)
    if column.kind == specs.DECIMAL:
        return col.try_cast("decimal(38,2)"), col.rlike(NUMBER_PATTERN)
    if column.kind == specs.DATE:
        return F.try_to_date(col, specs.DATE_PATTERN), col.rlike(DATE_SHAPE)
    return col, F.lit(True)


def _classify(text: SparkColumn, value: SparkColumn, syntax_ok: SparkColumn,
           column: Column) -> tuple[SparkColumn, SparkColumn]:
    """``(typed, reason)`` from the parse columns of one field."""
    if column.kind in (specs.LONG, specs.DECIMAL):
        if column.kind == specs.LONG:
            in_range = value.isNotNull()
        else:
            # Same scale as the value, so the comparison does not round the value first.
            bound = F.lit(10 ** (column.arg - 2)).cast("decimal(38,2)")
            in_range = value.isNotNull() & (F.abs(value) < bound)
        reason = (
            F.when(text.isNull(), F.lit(None).cast("string"))
            .when(~syntax_ok, F.lit("number"))
            .when(~in_range, F.lit("range"))
        )
        typed = F.when(text.isNotNull() & syntax_ok & in_range, value.cast(column.spark_type))
        return typed, reason
    if column.kind == specs.DATE:
        ok = syntax_ok & value.isNotNull()
        reason = F.when(text.isNull(), F.lit(None).cast("string")).when(~ok, F.lit("date"))
        return F.when(ok, value), reason
    if column.arg is None:
        return text, F.lit(None).cast("string")
    too_long = F.length(text) > column.arg
    reason = F.when(text.isNull(), F.lit(None).cast("string")).when(too_long, F.lit("length"))
    return F.when(~too_long, text), reason


def convert(col: SparkColumn, column: Column) -> tuple[SparkColumn, SparkColumn]:
    """Return ``(typed, reason)`` for an already null-normalized text column.

    This single-expression form repeats the parse inside both results; for
    whole tables use :func:`convert_frame`, which parses each field once.
    """
    value, syntax_ok = _parse(col, column)
    return _classify(col, value, syntax_ok, column)


def convert_frame(df, spec: TableSpec, keep: list[str]):
    """Null-normalize, parse and classify every field of ``spec`` in stacked projections.

    Returns ``df`` with the ``keep`` columns, the raw text as ``_raw_<name>``,
    the typed value as ``<name>`` and the reason code as ``_why_<name>``.  Each
    regex, cast and date parse is evaluated once per field.
    """
    names = spec.column_names
    step1 = df.select(
        *[F.col(c) for c in keep],
        *[F.col(n).alias(f"_raw_{n}") for n in names],
        *[null_tokens(F.col(n)).alias(f"_txt_{n}") for n in names],
    )
    parsed = []
    for column in spec.columns:
        value, syntax_ok = _parse(F.col(f"_txt_{column.name}"), column)
        parsed += [value.alias(f"_val_{column.name}"), syntax_ok.alias(f"_ok_{column.name}")]
    step2 = step1.select(*[F.col(c) for c in keep], *[F.col(f"_raw_{n}") for n in names],
                         *[F.col(f"_txt_{n}") for n in names], *parsed)
    classified = []
    for column in spec.columns:
        n = column.name
        typed, reason = _classify(F.col(f"_txt_{n}"), F.col(f"_val_{n}"), F.col(f"_ok_{n}"), column)
        classified += [typed.alias(n), reason.alias(f"_why_{n}")]
    return step2.select(*[F.col(c) for c in keep], *[F.col(f"_raw_{n}") for n in names], *classified)


def bad_field_count(reasons: list[SparkColumn]) -> SparkColumn:
    """Number of bad fields of a record."""
    total = F.lit(0)
    for reason in reasons:
        total = total + F.when(reason.isNotNull(), 1).otherwise(0)
    return total.cast("int")
