"""Typed projection and all-or-nothing validation of staged records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_staging.functions.convert import bad_field_count, convert_frame, null_tokens
from retail_staging.specs import TableSpec


def normalize_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn the null tokens into NULL in ``columns``; other columns and text stay as they are."""
    wanted = set(columns)
    return df.select(*[null_tokens(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def project_typed(df: DataFrame, spec: TableSpec, keep: list[str] | None = None,
                  with_bad_fields: bool = False) -> DataFrame:
    """Convert the spec's text columns to their staging types; bad values become NULL.

    ``keep`` columns are carried in front.  With ``with_bad_fields`` an int
    column ``bad_fields`` counts the fields that could not convert.
    """
    keep = keep or []
    conv = convert_frame(df, spec, keep)
    cols = [F.col(c) for c in keep] + [F.col(n) for n in spec.column_names]
    if with_bad_fields:
        cols.append(bad_field_count([F.col(f"_why_{n}") for n in spec.column_names]).alias("bad_fields"))
    return conv.select(*cols)


def check_records(df: DataFrame, spec: TableSpec, keep: list[str]) -> DataFrame:
    """Typed columns plus validation columns for every record.

    Adds ``_bad`` (any bad field), ``_bad_column`` (leftmost bad column), and
    ``_bad_value`` / ``_bad_reason`` for that column.
    """
    conv = convert_frame(df, spec, keep)
    names = spec.column_names

    def of_first_bad(value: str) -> F.Column:
        """``value``, with a column's name for {}, of the leftmost bad column; one text is planned faster than nested calls."""
        return F.expr("CASE " + " ".join(f"WHEN `_why_{n}` IS NOT NULL THEN {value.format(n)}" for n in names) + " END")

    return conv.select(
        *[F.col(c) for c in keep],
        *[F.col(n) for n in names],
        of_first_bad("'{}'").alias("_bad_column"),
        of_first_bad("`_raw_{}`").alias("_bad_value"),
        of_first_bad("`_why_{}`").alias("_bad_reason"),
    ).withColumn("_bad", F.col("_bad_column").isNotNull())


def bad_fields(df: DataFrame, spec: TableSpec, keep: list[str]) -> DataFrame:
    """One row per bad field: ``keep`` columns, ``column_name``, ``raw_value``, ``reason``."""
    conv = convert_frame(df, spec, keep)
    entries = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"_raw_{n}").alias("raw_value"),
                 F.col(f"_why_{n}").alias("reason"))
        for n in spec.column_names
    ])
    bad = F.filter(entries, lambda e: e["reason"].isNotNull())
    return (
        conv.select(*[F.col(c) for c in keep], F.explode(bad).alias("_e"))
        .select(*keep, "_e.column_name", "_e.raw_value", "_e.reason")
    )


def file_report(checked: DataFrame, file_col: str = "file_id") -> DataFrame:
    """Per file: rows parsed, bad rows and the first bad record.

    ``checked`` comes from :func:`check_records` and carries ``stg_row_number``.
    """
    first = F.min(F.when(F.col("_bad"), F.struct(
        F.col("stg_row_number").alias("row"),
        F.col("_bad_column").alias("column"),
        F.col("_bad_value").alias("value"),
        F.col("_bad_reason").alias("reason"),
    )))
    return checked.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows_parsed"),
        F.count_if(F.col("_bad")).alias("bad_rows"),
        first.alias("_first"),
    ).select(
        file_col, "rows_parsed", "bad_rows",
        F.col("_first.row").alias("first_bad_row"),
        F.col("_first.column").alias("first_bad_column"),
        F.col("_first.value").alias("first_bad_value"),
        F.col("_first.reason").alias("first_bad_reason"),
    )


REASON_TEXT = {
    "number": "is not a number",
    "range": "is out of range",
    "date": "is not a valid yyyy-MM-dd date",
    "length": "is too long",
}


def error_message(file_name, row, column, value, reason) -> F.Column:
    """Readable first-error text for a failed file: value, reason, file, row and column."""
    reason_text = F.coalesce(*[F.when(reason == F.lit(k), F.lit(v)) for k, v in REASON_TEXT.items()])
    return F.when(row.isNotNull(), F.format_string(
        "Value '%s' %s\n  File '%s', row %d, column %s",
        value, reason_text, file_name, row, F.upper(column),
    ))
