"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 and 1 and normalised: 1 keeps the
shares, 0 makes all sources equal.  Bisection finds the exponent that meets a target entropy or
keeps repetition within a limit.  The budget is the smallest that uses every document at least once, so nothing is
dropped; small sources are repeated.

The weights are realised by permuted blocks.  A source's documents are dealt by hash into blocks, and every
pass over the source visits its blocks in an order of its own; the last pass stops where the source's budget ends.
Only block totals are sorted and summed, so a source with a third of all rows is never in one task.

Defined results: a null source is a source of its own; texts without words have no tokens and join
the passes of their block; a source without tokens is passed once; repeated rows are drawn together; no documents give none.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_staging.llm.common import stored

#: Times a document may be used.
MAX_REPEATS = 2.0
#: Blocks a source's documents are dealt into; the budget is met to within one of them.
BLOCKS = 256
#: Rows of the block plan (about 60 bytes each) that are broadcast; a larger plan is shuffled.
BROADCAST_PLAN_ROWS = 100_000


def weights(shares: list[float], exponent: float) -> list[float]:
    raised = [share**exponent for share in shares]
    return [r / sum(raised) for r in raised]


def entropy(parts: list[float]) -> float:
    return -sum(p * math.log(p) for p in parts if p)


def repeats(shares: list[float], exponent: float) -> list[float]:
    """Passes over each source when the one used least is passed once."""
    per_token = [w / s for w, s in zip(weights(shares, exponent), shares)]
    return [p / min(per_token) for p in per_token]


def find_exponent(shares: list[float], max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> float:
    """The smallest exponent that neither passes the target entropy nor repeats a source too often."""

    def allowed(exponent: float) -> bool:
        flat_enough = target_entropy is None or entropy(weights(shares, exponent)) <= target_entropy
        return flat_enough and max(repeats(shares, exponent)) <= max_repeats

    low, high = 0.0, 1.0
    if not shares or allowed(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if allowed(middle) else (middle, high)
    return high


def count_words(text: str = "text") -> Column:
    """Words between white space: a rough measure where no tokenizer is at hand."""
    trimmed = F.trim(F.coalesce(F.col(text), F.lit("")))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, "\\s+"))).cast("long")


def mix(docs: DataFrame, tokens: Column | None = None, max_repeats: float = MAX_REPEATS,
        target_entropy: float | None = None, seed: int = 11) -> DataFrame:
    """Each use of a document: its row as ``row``, its ``pass`` over the source and its ``place`` in the mixture.

    ``tokens`` counts a row's tokens; without it, words are counted, which puts languages without spaces far too low.
    Sorting by ``place`` (0 to 1) gives a stream that has the target weights everywhere.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS))
    totals = stored(docs.groupBy(key.alias("_source"), block.alias("_block")).agg(
        F.sum(count_words() if tokens is None else tokens).alias("_tokens")), "mixing-blocks")
    sources = {r["_source"]: r["n"] for r in totals.groupBy("_source").agg(F.sum("_tokens").alias("n")).collect()}
    filled = {name: n for name, n in sources.items() if n}
    shares = [n / sum(filled.values()) for n in filled.values()]
    used = dict(zip(filled, repeats(shares, find_exponent(shares, max_repeats, target_entropy)))) if shares else {}
    passes = docs.sparkSession.createDataFrame([(name, float(used.get(name, 1.0))) for name in sources], "_source string, _passes double")

    each_pass = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.round("_passes", 6)) - 1, F.lit(0)).cast("int")))
    turns = totals.join(passes, "_source").withColumn("_pass", each_pass)
    order = Window.partitionBy("_source").orderBy("_pass", F.xxhash64("_block", "_pass", F.lit(seed)), "_block")
    spent = F.sum("_tokens").over(order)
    budget = F.col("_passes") * F.sum(F.when(F.col("_pass") == 0, F.col("_tokens"))).over(Window.partitionBy("_source"))
    plan = turns.select("_source", "_block", "_pass", spent.alias("_spent"), budget.alias("_budget"))
    plan = stored(plan.where((F.col("_pass") == 0) | (F.col("_spent") <= F.col("_budget"))).select(
        "_source", "_block", "_pass", F.coalesce(F.least(F.col("_spent") / F.nullif("_budget", F.lit(0.0)), F.lit(1.0)), F.lit(0.0)).alias("_place")),
        "mixing-plan")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("_source"), block.alias("_block"))
    side = F.broadcast(plan) if plan.count() <= BROADCAST_PLAN_ROWS else plan
    return rows.join(side, ["_source", "_block"]).select("row", F.col("_pass").alias("pass"), F.col("_place").alias("place"))
