"""Helpers the operators of this package share: reading inputs, storing intermediate tables, mapping text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_staging.session import new_workspace

#: Rows handed to a text function at a time, so that only a slice of an Arrow batch is held twice.
SLICE_ROWS = 500


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the reading tasks that ran on it.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_slices(df: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``function`` to every slice of at most ``SLICE_ROWS`` rows of ``df``, without a shuffle.

    Ids pass as text: beside a null, pandas would turn whole numbers into floats and round the large ones.
    """
    ids = [name for name in df.columns if name.endswith("_id") and f"{name} long" in schema]
    for name in ids:
        schema = schema.replace(f"{name} long", f"{name} string")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                yield function(batch.iloc[start : start + SLICE_ROWS])

    mapped = df.withColumns({name: F.col(name).cast("string") for name in ids}).mapInPandas(run, schema)
    return mapped.withColumns({name: F.col(name).cast("long") for name in ids})


def fixed_point(vectors: DataFrame, scale: float, offset: int = 0) -> DataFrame:
    """vec_id and ``vector``: every component as the long floor(scale * component) + offset.

    Left out are vectors that are null, empty or hold null or non-finite components, and those of another length than
    most.  Components beyond 2^40 after scaling count as 2^40.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~bad)
    usual = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    most = float(1 << 40)

    def whole(x):
        return F.floor(F.greatest(F.least(x.cast("double") * F.lit(float(scale)), F.lit(most)), F.lit(-most))).cast("long") + F.lit(offset)

    return rows.where(F.size("embedding") == (usual["size"] if usual else 0)).select(
        "vec_id", F.transform("embedding", whole).alias("vector"))
