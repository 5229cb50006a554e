"""Exact top-k search by inner product: columnar branch and bound.

Vectors are held in vertical layout, one row of memory per dimension, and dimensions are read block by block.
After each block a candidate's score so far is known, and what the unread dimensions can still add is at most the
product of the two remaining masses (Cauchy-Schwarz on the norms of the unread parts).  The same bound says what k candidates
are sure to reach.  A candidate that cannot reach that, or the k-th best score so far, is dropped, and the rest are
compacted before the next block is read.
Candidates come by falling norm, so good scores are found early.

Components are whole numbers (see :func:`common.fixed_point`), so scores are exact whatever the order of additions.  Vectors are
dealt into shards and queries into blocks; a task searches one shard for one block, and the best of all shards are merged.

Defined results: vectors that :func:`common.fixed_point` leaves out and rows without an id take no part; a query is never
its own neighbour, nor is another row with its id; queries that repeat are answered repeatedly; with fewer candidates than asked for,
all are returned; ties go to the smaller id; no queries give no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_staging.llm.common import fixed_point, stored

#: Dimensions read at a time, and candidates compared at a time.
DIMENSIONS, CANDIDATES = 16, 2048
SHARD_ROWS, QUERY_ROWS = 8192, 4096
#: Whole numbers below this are exact as doubles.
EXACT = float(1 << 53)


def _remaining(columns: np.ndarray, starts: list[int]) -> list[np.ndarray]:
    """Per block start, the norm of every vector over the dimensions from there on."""
    squares = np.square(columns.astype(float))
    return [np.sqrt(squares[start:].sum(axis=0)) for start in starts]


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
           compared: list[int] | None = None) -> list[tuple[int, int, int]]:
    """The ``k`` best candidates of every query, as (index of the query, vec_id, score), best first.

    ``vectors`` and ``queries`` hold one vector per row.  ``compared`` gets the number of candidates left after each block.
    """
    mass = np.square(vectors.astype(float)).sum(axis=0)
    dimensions = np.argsort(-mass, kind="stable")
    by_norm = np.argsort(-np.square(vectors.astype(float)).sum(axis=1), kind="stable")
    ids, columns, asked = ids[by_norm], vectors[by_norm].T[dimensions], queries.T[dimensions]
    starts = list(range(0, len(dimensions), DIMENSIONS))
    rest, asked_rest = _remaining(columns, [*starts, len(dimensions)]), _remaining(asked, [*starts, len(dimensions)])
    number = float if rest[0].max() * asked_rest[0].max() < EXACT else object
    columns, asked = columns.astype(number), np.ascontiguousarray(asked.T).astype(number)
    best = [(np.empty(0, np.int64), np.empty(0, number)) for _ in query_ids]
    for first in range(0, len(ids), CANDIDATES):
        part = slice(first, first + CANDIDATES)
        block, block_ids, most = columns[:, part], ids[part], [r[part] for r in rest]
        opening = asked[:, :DIMENSIONS] @ block[:DIMENSIONS]
        for q, own in enumerate(query_ids):
            limit = best[q][1][-1] if len(best[q][1]) == k else -np.inf
            if asked_rest[0][q] * most[0][0] * (1 + 1e-9) <= limit - 1:
                continue
            left, score = np.flatnonzero(block_ids != own), opening[q]
            score = score[left]
            for n, start in enumerate(starts):
                if n:
                    end = start + DIMENSIONS
                    score = score + asked[q, start:end] @ block[start:end, left]
                more = asked_rest[n + 1][q] * most[n + 1][left] * (1 + 1e-9)
                if len(left) > k:  # k candidates are sure to reach this much
                    limit = max(limit, np.partition(score - more, -k)[-k])
                could = (score + more > limit - 1).astype(bool)
                left, score = left[could], score[could]
                if compared is not None:
                    compared[n] += len(left)
            if len(left):
                found, scores = np.append(best[q][0], block_ids[left]), np.append(best[q][1], score)
                top = np.lexsort((found, -scores))[:k]
                best[q] = found[top], scores[top]
    return [(q, int(i), int(s)) for q, (found, scores) in enumerate(best) for i, s in zip(found, scores)]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024) -> DataFrame:
    """The ``k`` best ``vectors`` of each query by inner product: query_id, rank, vec_id, score.

    Both inputs have vec_id and embedding.  Components are compared as floor(scale * component).
    """
    result = "query_row long, query_id long, vec_id long, score long"
    held = stored(fixed_point(vectors.where("vec_id IS NOT NULL"), scale), "search-vectors")
    asked = stored(fixed_point(queries.where("vec_id IS NOT NULL"), scale), "search-queries")
    shards, blocks = max(1, -(-held.count() // SHARD_ROWS)), max(1, -(-asked.count() // QUERY_ROWS))

    def dealt(part: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        # by row, so that one id on many rows does not fill a shard
        row = part.withColumn("query_row", F.monotonically_increasing_id())
        return row.withColumns({own: F.pmod(F.xxhash64("query_row"), F.lit(count)),
                                other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))})

    def search_shard(part: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        names = ["query_row", "query_id", "vec_id", "score"]
        if not len(part) or not len(wanted):
            return pd.DataFrame({name: np.empty(0, np.int64) for name in names})
        query_ids, rows = wanted["vec_id"].to_numpy(), wanted["query_row"].to_numpy()
        found = search(part["vec_id"].to_numpy(), np.stack(part["vector"]), query_ids, np.stack(wanted["vector"]), k)
        longest = (1 << 63) - 1
        return pd.DataFrame([(rows[q], query_ids[q], i, max(-longest, min(longest, s))) for q, i, s in found], columns=names)

    found = (dealt(held, "shard", shards, "block", blocks).groupBy("shard", "block")
             .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy("shard", "block")).applyInPandas(search_shard, result))
    place = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
