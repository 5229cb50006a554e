"""Session helpers: the shared working folder and size-checked joins."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A side with at most this many rows and bytes is broadcast; larger sides are shuffled.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 << 20
# Sides of so few rows are small whatever they hold, since staged texts have length limits; their bytes are not counted.
BROADCAST_ALWAYS_ROWS = 50_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a folder every executor can reach.  A
    local session without the setting gets a fresh temporary folder, which is
    then set as the checkpoint folder of the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="retail-staging-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder under the checkpoint folder for one job's tables."""
    return f"{checkpoint_root(spark)}/retail_staging/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small intermediate result by a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Keep a large intermediate result as Parquet: a fraction of a checkpoint's bytes, of which readers take only their columns."""
    path = new_workspace(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether both hold the same rows, each equally often; nulls are equal.  Each side is read and moved once."""
    sides = left.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))
    return sides.groupBy(*left.columns).agg(F.sum("_side").alias("_more")).where("_more <> 0").isEmpty()


def row_digest(columns: list[str]) -> Column:
    """A hash of a row that also tells which of its columns are null."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def sized_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, small_rows: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its size is checked.

    ``small`` should already be materialized (see :func:`materialize`) so that
    counting it is cheap.  Beyond ``max_rows`` or the limit in bytes the join is a shuffle.
    """
    rows = small.count() if small_rows is None else small_rows
    fits = rows <= max_rows
    if fits and rows > BROADCAST_ALWAYS_ROWS:
        fits = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] <= BROADCAST_MAX_BYTES
    side = F.broadcast(small) if fits else small
    return big.join(side, on, how)
