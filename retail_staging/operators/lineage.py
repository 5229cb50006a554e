"""Record numbering within a file, without sending a whole file to one task.

A staging row records its position in its file (``stg_row_number``, from 1,
header and blank lines excluded).  A plain ``row_number()`` window per file
would put every record of a file in one task, and one file may hold a large
share of all records.  Both numberings here bound the work per task:

* :func:`rank_by_line` numbers records that carry their physical line number
  (staged-record tables).  Records are grouped in buckets of at most
  ``bucket_lines`` consecutive line numbers; a small per-bucket count gives
  each bucket its offset, and records are ranked only within their bucket.
* :func:`number_by_split` numbers records straight from a CSV scan, where the
  order of records inside each file split is the file order.  A small table of
  per-split counts gives each split its offset in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_staging.session import materialize, sized_join

# Largest number of consecutive line numbers ranked together in one group.
BUCKET_LINES = 1 << 20


def rank_by_line(df: DataFrame, file_col: str = "file_id", line_col: str = "line_no",
                 out_col: str = "stg_row_number", bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """Add ``out_col`` = 1 + number of records of the same file with a smaller line number."""
    bucket = F.floor(F.col(line_col) / F.lit(bucket_lines)).cast("long")
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(file_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(file_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        file_col, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    local = Window.partitionBy(file_col, "_bucket").orderBy(line_col)
    ranked = with_bucket.withColumn("_local", F.rank().over(local))
    # The window leaves the records hash-partitioned by (file, bucket), so only the
    # small offsets side is shuffled for this join.
    joined = ranked.join(offsets, [file_col, "_bucket"])
    return joined.withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_bucket", "_local", "_offset"
    )


def number_by_split(df: DataFrame, file_col: str, out_col: str = "stg_row_number") -> DataFrame:
    """Number CSV records in file order.

    ``df`` must come straight from a file scan and carry ``_block`` (the split's
    start offset in its file) and ``_mono`` (``monotonically_increasing_id()``
    taken right after the scan, before any filter or shuffle).  Within a split
    the ids of consecutive records are consecutive.
    """
    splits = df.groupBy(file_col, "_block").agg(
        F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(
        splits.select(
            file_col, "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
        )
    )
    joined = sized_join(df, offsets, [file_col, "_block"])
    number = F.col("_offset") + F.col("_mono") - F.col("_first") + F.lit(1)
    return joined.withColumn(out_col, number.cast("long")).drop("_block", "_mono", "_first", "_offset")
