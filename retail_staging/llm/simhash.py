"""SimHash near-duplicates: fingerprints within a few bits of each other share a component.

The search follows the generalised pigeonhole principle.  The 64 bits are grouped into
partitions of correlated bits, each with its own distance threshold; the thresholds add up to the
maximum distance less the number of partitions plus one, so two near fingerprints
stay within the threshold of at least one partition.  Dynamic programming picks the
thresholds with the fewest expected candidates.  Every fingerprint is posted under its value in
each partition, and under the values that differ by up to the threshold.  Postings that meet
are verified on all bits.

Copies collapse before the search: only distinct fingerprints take part.  A posting list yields
links that connect its near members, never all pairs; lists above ``LIST_ROWS``
are split into pairs of blocks, so no task holds an unbounded list.

Defined results: a null text, or one without words, has fingerprint zero and links like any
other; rows without a doc_id keep a fingerprint and get the component of the others, or null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_staging.llm.common import map_slices, stored
from retail_staging.llm.components import smallest_reachable

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Postings compared in one piece; longer lists are split.
LIST_ROWS = 4096


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint: a bit is set if more than half of the shingle hashes have it."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*[tokens[k:] for k in range(words)]))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), "<u8")
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    bits = (2 * counts > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and signed fingerprint ``fp`` of every document."""

    def measure(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": rows["doc_id"], "fp": [fingerprint(t, words) for t in rows["text"]]})

    return map_slices(docs.select("doc_id", "text"), measure, "doc_id long, fp long")


@dataclass(frozen=True)
class Partition:
    """Bit positions and the distance up to which values in them are probed (-1: not at all)."""

    bits: tuple[int, ...]
    threshold: int


def _bit_statistics(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            for start in range(0, len(batch), 1 << 14):
                part = batch["fp"].to_numpy("<i8")[start : start + (1 << 14)].copy()
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                both += bits.T @ bits
                n += len(part)
        yield pd.DataFrame({"a": [-1, *np.repeat(range(BITS), BITS)], "b": [-1, *np.tile(range(BITS), BITS)],
                            "n": [n, *both.ravel().astype(int)]})

    rows = nodes.select("fp").mapInPandas(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).collect()
    both = np.zeros((BITS, BITS))
    total = 0
    for r in rows:
        if r["a"] < 0:
            total = r["n"]
        else:
            both[r["a"], r["b"]] = r["n"]
    return total, both


def _correlated_groups(total: int, both: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Split the bits into ``parts`` groups of near-equal size, each grown from its most correlated bits."""
    p = both.diagonal() / max(total, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    correlation = np.abs(both / max(total, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(parts, 0, -1):
        size = -(-len(left) // k)
        group = [max(left, key=lambda b: correlation[b, left].sum())]
        while len(group) < size:
            rest = [b for b in left if b not in group]
            group.append(max(rest, key=lambda b: correlation[b, group].sum()))
        left = [b for b in left if b not in group]
        groups.append(tuple(sorted(group)))
    return groups


def plan_partitions(total: int, both: np.ndarray, distance: int = MAX_DISTANCE) -> list[Partition]:
    """Choose partitions and thresholds with the least expected postings and candidate pairs."""
    differ = 2 * (p := both.diagonal() / max(total, 1)) * (1 - p)
    best: tuple[float, list[Partition]] | None = None
    for parts in range(1, distance + 2):
        groups = _correlated_groups(total, both, parts)
        costs = []
        for group in groups:
            within = np.eye(1, distance + 1)[0]  # chance that a pair differs in exactly t bits of the group
            for bit in group:
                within = within * (1 - differ[bit]) + np.append(0, within[:-1]) * differ[bit]
            probes = np.cumsum([sum(1 for _ in combinations(group, t)) for t in range(distance + 1)])
            costs.append([0.0, *(total * probes + total**2 / 2 * np.cumsum(within))])
        # best[s]: least cost of the groups so far whose thresholds, each plus one, add up to s
        table: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for own in costs:
            new: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in table.items():
                for t, extra in enumerate(own):
                    if used + t <= distance + 1 and cost + extra < new.get(used + t, (np.inf,))[0]:
                        new[used + t] = (cost + extra, [*chosen, t - 1])
            table = new
        cost, thresholds = table[distance + 1]
        if best is None or cost < best[0]:
            best = cost, [Partition(g, t) for g, t in zip(groups, thresholds)]
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _postings(nodes: DataFrame, partitions: list[Partition]) -> DataFrame:
    """One row per fingerprint and probed value: part, value, fp and node."""
    out = None
    for k, part in enumerate(partitions):
        if part.threshold < 0:
            continue
        flips = [_signed(sum(1 << b for b in chosen)) for t in range(part.threshold + 1) for chosen in combinations(part.bits, t)]
        value = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in part.bits))))
        rows = nodes.select(F.lit(k).alias("part"), value.alias("value"), "fp", "node")
        if len(flips) > 1:
            rows = rows.withColumn("flip", F.explode(F.array(*map(F.lit, flips))))
            rows = rows.withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip")
        out = rows if out is None else out.unionByName(rows)
    return out


def _in_blocks(postings: DataFrame, limit: int) -> DataFrame:
    """Give each posting the block pair(s) it is compared in; only lists above ``limit`` have more than one."""
    blocks = F.ceil(F.col("count") / limit).cast("int")
    long_lists = stored(postings.groupBy("part", "value").count().where(F.col("count") > limit)
                        .select("part", "value", blocks.alias("blocks")), "simhash-long-lists")
    whole = F.lit(0).alias("p"), F.lit(0).alias("q")
    if long_lists.isEmpty():
        return postings.select("*", *whole)
    rest = postings.join(long_lists, ["part", "value"], "left")
    own = F.pmod(F.xxhash64("fp"), F.coalesce("blocks", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    return rest.select("part", "value", "fp", "node", own.alias("own"), other.alias("other")).select(
        "part", "value", "fp", "node", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))


def _forest(fp: np.ndarray, node: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all near members of one list: a breadth-first search over the unreached ones."""
    links, left = [], np.arange(len(fp))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            here = queue.pop()
            near = np.bitwise_count(fp[left] ^ fp[here]) <= distance
            if near.any():
                found = left[near]
                links += [(node[here], node[k]) for k in found]
                queue += found.tolist()
                left = left[~near]
    return links


def links(nodes: DataFrame, distance: int = MAX_DISTANCE, list_rows: int = LIST_ROWS) -> DataFrame:
    """Links (a, b) between nodes (fp, node) that connect all fingerprints within ``distance`` bits."""
    partitions = plan_partitions(*_bit_statistics(nodes), distance)
    keys = ["part", "value", "p", "q"]
    lists = _in_blocks(_postings(nodes, partitions), list_rows).repartition(*keys).sortWithinPartitions(*keys)

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: pd.DataFrame | None = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            last = np.flatnonzero((rows[keys] != rows[keys].shift()).any(axis=1))[-1]
            kept = rows.iloc[last:]
            yield compare(rows.iloc[:last])
        if kept is not None:
            yield compare(kept)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        fp, node = rows["fp"].to_numpy("i8").view("u8"), rows["node"].to_numpy("i8")
        starts = np.flatnonzero((rows[keys] != rows[keys].shift()).any(axis=1))
        sizes = np.diff(np.append(starts, len(rows)))
        twos = starts[sizes == 2]
        near = twos[np.bitwise_count(fp[twos] ^ fp[twos + 1]) <= distance] if len(twos) else twos
        found = list(zip(node[near], node[near + 1]))
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found += _forest(fp[start : start + size], node[start : start + size], distance)
        return pd.DataFrame(found, columns=["a", "b"], dtype="i8")

    return lists.mapInPandas(verify, "a long, b long")


def _grouped(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """Per document: doc_id, fingerprint, its component (a fingerprint) and component_id (the smallest doc_id there).

    Fingerprints are the nodes, so texts that share a doc_id keep apart.
    """
    prints = stored(fingerprints(docs, words), "simhash-fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")).where("least is not null").withColumn("node", F.col("fp")), "simhash-nodes")
    components = smallest_reachable(links(nodes, distance))
    joined = nodes.join(components, "node", "left").select("fp", "least", F.coalesce("component", "node").alias("component"))
    ids = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(joined.select("fp", "component").join(ids, "component"), "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component", "component_id")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Per document: doc_id, fingerprint (hex) and component_id, the smallest doc_id reachable over links."""
    return _grouped(docs, words, distance).drop("component")


def keep_one(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each component, that with its smallest doc_id; rows without a doc_id stay.

    Rows that share a doc_id are told apart by their fingerprints, so a repeated row goes and another text
    under the same doc_id is judged by its own component.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    judged = stored(_grouped(docs, words, distance).where("doc_id is not null"), "simhash-judged")
    shared = stored(judged.groupBy("doc_id").count().where("count > 1").select("doc_id"), "simhash-shared-ids")
    dropped = judged.where("doc_id <> component_id").select("doc_id").unionByName(shared)
    kept = docs.join(dropped, "doc_id", "left_anti").select(*columns)
    if shared.isEmpty():
        return kept

    @F.pandas_udf("string")
    def digits(texts: pd.Series) -> pd.Series:
        return pd.Series([f"{fingerprint(t, words) % (1 << BITS):016x}" for t in texts])

    leaders = judged.where("doc_id = component_id").join(shared, "doc_id", "left_semi").groupBy("doc_id", "component").agg(
        F.min("fingerprint").alias("_print"))
    rows = docs.select(F.struct(*columns).alias("_row"), "doc_id", digits("text").alias("_print"))
    first = rows.join(leaders, ["doc_id", "_print"]).groupBy("doc_id", "_print").agg(F.first("_row").alias("_row"))
    return kept.unionByName(first.select("_row.*"))
