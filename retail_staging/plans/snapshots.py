"""Current-row snapshots: one row per business key, merged into a current table.

Appended loads keep every copy of a key.  A snapshot keeps the copy from the
newest staged file (then the greatest file id, then the greatest row number)
and counts the copies.  Merging a snapshot into the current table updates
changed keys, inserts new ones and removes those the snapshot lacks.  The current table is
partitioned by a hash bucket of the key, and a merge rewrites only the buckets in which something
changed, with dynamic partition overwrite.  Every rewritten bucket gets a row without a key, which readers
skip, so that a bucket can also be emptied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_staging.plans.quality import latest_copies
from retail_staging.session import materialize, row_digest

BUCKETS = 64


def snapshot(table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Latest copy of every non-null ``key`` with the number of its copies."""
    latest = latest_copies(table, key, with_copies=True)
    return latest.select(key, *[c for c in columns if c != key], "stg_file_name", "stg_row_number", "copies")


def merge_snapshot(spark: SparkSession, path: str, snapshot_rows: DataFrame, key: str, buckets: int = BUCKETS,
                   exists: bool = True) -> DataFrame:
    """Bring the current table at ``path`` to ``snapshot_rows``; return the merged table."""
    new = snapshot_rows.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))

    def current() -> DataFrame:
        return spark.read.schema(new.schema).parquet(path).where(F.col(key).isNotNull())

    def state(rows: DataFrame, name: str) -> DataFrame:
        digest = F.sum(row_digest(snapshot_rows.columns).cast("decimal(38,0)"))
        return rows.groupBy("_bucket").agg(F.struct(F.count("*"), digest).alias(name))

    changed = state(new, "_new")
    if exists:
        changed = changed.join(state(current(), "_old"), "_bucket", "full").where(~F.col("_new").eqNullSafe(F.col("_old")))
    # At most one row per bucket. Stored, since the table it was read from is about to change.
    changed = materialize(changed.select("_bucket"))
    marks = changed.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in snapshot_rows.schema], "_bucket")
    rewritten = new.join(F.broadcast(changed), "_bucket", "left_semi").select(*new.columns).unionByName(marks)
    rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(path)
    return current().select(*snapshot_rows.columns)
