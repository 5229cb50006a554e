"""Conversion of staged text to the staging types, field by field."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_staging.functions.convert import convert, null_tokens
from retail_staging.specs import DATE, DECIMAL, LONG, TEXT, Column

CASES = [
    # (column, raw text, typed value, reason)
    (Column("n", LONG), "42", 42, None),
    (Column("n", LONG), "+5", 5, None),
    (Column("n", LONG), "-0", 0, None),
    (Column("n", LONG), "007", 7, None),
    (Column("n", LONG), "1.5", 2, None),
    (Column("n", LONG), "-1.5", -2, None),
    (Column("n", LONG), "2.4", 2, None),
    (Column("n", LONG), "9223372036854775807", 9223372036854775807, None),
    (Column("n", LONG), "9223372036854775807.4", 9223372036854775807, None),
    (Column("n", LONG), "9223372036854775807.5", None, "range"),
    (Column("n", LONG), "-9223372036854775808", -9223372036854775808, None),
    (Column("n", LONG), "99999999999999999999999999999999999999999", None, "range"),
    (Column("n", LONG), "abc", None, "number"),
    (Column("n", LONG), "1e5", None, "number"),
    (Column("n", LONG), ".5", None, "number"),
    (Column("n", LONG), "5.", None, "number"),
    (Column("n", LONG), " 12", None, "number"),
    (Column("n", LONG), "1 000", None, "number"),
    (Column("n", LONG), "--3", None, "number"),
    (Column("n", LONG), "1.2.3", None, "number"),
    (Column("p", DECIMAL, 12), "12.3", Decimal("12.30"), None),
    (Column("p", DECIMAL, 12), "1.005", Decimal("1.01"), None),
    (Column("p", DECIMAL, 12), "-1.005", Decimal("-1.01"), None),
    (Column("p", DECIMAL, 12), "12.005", Decimal("12.01"), None),
    (Column("p", DECIMAL, 12), "5.0", Decimal("5.00"), None),
    (Column("p", DECIMAL, 12), "9999999999.99", Decimal("9999999999.99"), None),
    (Column("p", DECIMAL, 12), "9999999999.995", None, "range"),
    (Column("p", DECIMAL, 12), "10000000000", None, "range"),
    (Column("p", DECIMAL, 12), "10000000000000", None, "range"),
    (Column("p", DECIMAL, 12), "12,50", None, "number"),
    (Column("p", DECIMAL, 12), "R$ 10,00", None, "number"),
    (Column("d", DATE), "2024-11-29", dt.date(2024, 11, 29), None),
    (Column("d", DATE), "2024-02-29", dt.date(2024, 2, 29), None),
    (Column("d", DATE), "2024-02-30", None, "date"),
    (Column("d", DATE), "2023-02-29", None, "date"),
    (Column("d", DATE), "2024-13-01", None, "date"),
    (Column("d", DATE), "2024", None, "date"),
    (Column("d", DATE), "29/11/2024", None, "date"),
    (Column("d", DATE), "2024-1-5", None, "date"),
    (Column("t", TEXT, 2), "SP", "SP", None),
    (Column("t", TEXT, 2), "ABC", None, "length"),
    (Column("t", TEXT, 2), "ÇÃ", "ÇÃ", None),
    (Column("t", TEXT, 5), "  sp ", "  sp ", None),
    (Column("t", TEXT, None), "x" * 5000, "x" * 5000, None),
]


@pytest.mark.parametrize("column,raw,typed,reason", CASES)
def test_convert(spark, column, raw, typed, reason):
    df = spark.createDataFrame([(raw,)], "v string")
    value, why = convert(null_tokens(F.col("v")), column)
    row = df.select(value.alias("value"), why.alias("why")).first()
    assert row.value == typed
    assert row.why == reason


@pytest.mark.parametrize("raw,expected", [("", None), ("null", None), ("NULL", None), (None, None),
                                          ("Null", "Null"), (" null", " null"), ("NULL ", "NULL "), ("nil", "nil")])
def test_null_tokens(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(null_tokens(F.col("v")).alias("v")).first().v == expected


def test_null_tokens_are_never_bad(spark):
    df = spark.createDataFrame([("",), ("null",), ("NULL",), (None,)], "v string")
    for column in (Column("n", LONG), Column("p", DECIMAL, 12), Column("d", DATE), Column("t", TEXT, 1)):
        value, why = convert(null_tokens(F.col("v")), column)
        rows = df.select(value.alias("value"), why.alias("why")).collect()
        assert all(r.value is None and r.why is None for r in rows)
