"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order of its nearest pivots: the pivots are a sample of the vectors, and
near vectors see them in a similar order.  The vectors are dealt into shards; each shard
posts its vectors in one inverted file per pivot, with the pivot's place in the vector's order.  A query reads
the files of its own nearest pivots and adds up how far places agree, which ranks the shard by
the footrule distance of the orders.  The best ranked are compared exactly, in double precision, and the
nearest of all shards are merged.

Queries go to every shard in blocks, so a task holds one shard and one block of queries.

Defined results: vectors that are null, zero, of another length than most or with null or non-finite components take
no part; with fewer candidates than asked for, all are returned; ties go to the smaller id; no queries
give no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_staging.llm.common import stored

#: Vectors sampled as pivots; the index itself holds every vector.
PIVOTS = 256
#: Nearest pivots kept of each vector's order.
PREFIX = 128
#: Part of a shard compared exactly, and the least number.
RERANKED, LEAST_RERANKED = 0.15, 400
SHARD_ROWS = 8192
QUERY_ROWS = 4096


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that take part, as doubles."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    usual = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (usual["size"] if usual else 0))


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The ``prefix`` pivots with the largest inner product, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :prefix]


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray,
                 k: int, prefix: int = PREFIX, share: float = RERANKED) -> list[tuple[int, int, float]]:
    """The ``k`` nearest found in one shard for each query, as (query_id, vec_id, score)."""
    prefix = min(prefix, len(pivots))
    # the file of a pivot: for each vector, how early the pivot stands in its order (0: not in its prefix)
    files = np.zeros((len(pivots), len(ids)), np.int16)
    files[pivot_orders(vectors, pivots, prefix), np.arange(len(ids))[:, None]] = prefix - np.arange(prefix)
    reranked = min(len(ids), max(LEAST_RERANKED, k + 1, math.ceil(share * len(ids))))
    found = []
    for query_id, query, order in zip(query_ids, queries, pivot_orders(queries, pivots, prefix)):
        # a pivot that both orders hold lowers their footrule distance by twice the lesser of the two values
        agreed = np.zeros(len(ids), np.int16)
        for place, pivot in enumerate(order):
            agreed += np.minimum(files[pivot], np.int16(prefix - place))
        best = np.argpartition(-agreed, reranked - 1)[:reranked]
        best = best[ids[best] != query_id]
        scores = vectors[best] @ query
        nearest = np.lexsort((ids[best], -scores))[:k]
        found += [(query_id, ids[best[j]], float(scores[j])) for j in nearest]
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by inner product: query_id, rank, vec_id, score.

    Both inputs have vec_id and embedding.  A vector is never its own neighbour.
    """
    result = "query_id long, vec_id long, score double"
    held, asked = stored(usable(vectors), "index-vectors"), stored(usable(queries), "index-queries")
    rows, query_rows = held.count(), asked.count()
    sample = [r["embedding"] for r in held.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]
    points = np.array(sample)
    shards, blocks = max(1, -(-rows // SHARD_ROWS)), max(1, -(-query_rows // QUERY_ROWS))

    def dealt(part: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return part.withColumns({own: F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(count)),
                                 other: F.explode(F.array(*[F.lit(k).cast("long") for k in range(others)]))})

    def search(part: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(part) or not len(wanted):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = search_shard(part["vec_id"].to_numpy(), np.stack(part["embedding"]), wanted["vec_id"].to_numpy(),
                             np.stack(wanted["embedding"]), points, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = (dealt(held, "shard", shards, "block", blocks).groupBy("shard", "block")
             .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy("shard", "block")).applyInPandas(search, result))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score")
