"""Groups of rows that are connected through any chain of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_staging.session import materialize


def _with_least(pairs: DataFrame) -> DataFrame:
    """``pairs`` (u, v) with ``low``, the least of ``u`` and all values paired with it.

    It is a grouped minimum that is joined back, so the neighbours of one value are never gathered in one task.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return pairs.join(least, "u").select("u", "v", F.least("u", "low").alias("low"))


def _pairs(*sides: DataFrame) -> DataFrame:
    """The different pairs of two values in ``sides``, each with columns for the greater and the lesser one."""
    return reduce(DataFrame.union, sides).toDF("u", "v").where("u <> v").distinct()


def least_connected(links: DataFrame) -> DataFrame:
    """For every value in ``links`` (u, v): ``u`` and the least value connected with it, ``least``.

    Each pass first moves the greater neighbours of every value to its least one, then the lesser ones, until
    nothing moves; then every group is a star around its least value.  The number of passes grows with
    the logarithm of the longest chain.  Links of a value with itself and repeated links have no effect.
    """
    edges = materialize(_pairs(links.select(F.greatest("u", "v"), F.least("u", "v"))))
    while True:
        around = _with_least(edges.union(edges.select("v", "u")))
        greater_moved = _pairs(around.where("v > u").select("v", "low"))
        around = _with_least(greater_moved)
        moved = materialize(_pairs(around.select("v", "low"), around.select("u", "low")))
        if moved.count() == edges.count() and moved.exceptAll(edges).isEmpty():
            break
        edges = moved
    return edges.select("u", F.col("v").alias("least")).unionByName(
        edges.select(F.col("v").alias("u"), F.col("v").alias("least")).distinct())
