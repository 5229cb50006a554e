"""Quality rules: a learned, ordered list of threshold conjunctions that rejects low-quality documents.

Everything here is DataFrame work.  ``text_statistics`` measures each text with column
expressions.  ``learn_rules`` runs sequential covering on the labelled documents: a rule grows
one threshold at a time, by the gain in information about low quality, on two thirds of the
labels; it is then pruned on the other third, and the documents it covers are set aside before
the next rule is learned.  ``first_rule`` turns the list into one conditional expression.

Defined results: a null or empty text has no words and zero statistics; a document without a
label only gets a verdict; without labels of both kinds there are no rules, so the method rejects
nothing; repeated rows are measured one by one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_staging.llm.common import stored

#: White space that separates words.
SPACE = "\\x20\\x09-\\x0D"
#: Words in a window whose repetition counts.
WINDOW = 5
#: Share-like measures the rules may test; each is comparable between short and long texts.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "chars_per_word": "word_chars / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "exclamations_per_word": "n_exclamations / n_words",
    "doubled_word_share": "n_doubled_words / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "duplicate_lines_per_word": "n_dup_lines / n_words",
    "words": "n_words",
}
#: Thresholds tried per measure: these quantiles of the labelled documents, closer at the ends, where low quality lies.
QUANTILES = [k / 200 for k in (1, 2, 4, 6, 8, *range(10, 200, 10), 192, 194, 196, 198, 199)]
#: Labelled documents used for learning; above it, a sample by hashed id.
MAX_LABELS = 500_000
MAX_RULES = 8
MAX_CONDITIONS = 3
#: Share of truly low-quality documents among those a rule covers, on the pruning third.
MIN_PRECISION = 0.98
#: Documents of the pruning third that a rule has to cover.
MIN_COVER = 5


@dataclass(frozen=True)
class Condition:
    """``measure`` at or above ``threshold``, or below it."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def _count_chars(text: Column, kept: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")


def text_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """Statistics of every whole ``text``; ``carried`` columns of ``docs`` are kept beside them.

    ``n_repeat_words`` counts the words lying in a five-word window that occurs at least twice in
    its text.  Windows are compared by 64-bit hashes; the positions of repeated ones come
    from a sort, so a long text costs n log n, and texts without repetition skip that step.

    Store the result before filtering on it.  Otherwise Spark pushes the filter down, which puts
    whole array expressions inside each other and computes them once per word.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.regexp_replace(text, f"^[{SPACE}]+|[{SPACE}]+\\z", "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    first = docs.select(
        *carried,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+")).alias("_words"),
        F.when(F.instr(text, "\n") > 0, lines).alias("_lines"),
        F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        _count_chars(text, "#*$%&|<>").alias("n_symbols"),
        _count_chars(text, "A-Z").alias("n_capitals"),
        _count_chars(text, "!").alias("n_exclamations"),
    )
    counts = ("word_chars", "n_symbols", "n_capitals", "n_exclamations")
    hashed = first.select(
        *carried, *counts,
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_hashes"),
        F.coalesce(F.size("_lines") - F.size(F.array_distinct("_lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
    )
    hashes, size = F.col("_hashes"), F.size("_hashes")
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(size - WINDOW + 1, F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]),
    )
    windowed = hashed.select(
        *carried, *counts, "n_dup_lines",
        size.cast("long").alias("n_words"),
        F.size(F.filter(hashes, lambda h, i: h == F.get(hashes, i + 1))).cast("long").alias("n_doubled_words"),
        windows.alias("_windows"),
    )
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = windowed.withColumn(
        "_ordered",
        F.when(repeated, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    ).drop("_windows")
    pairs = F.col("_ordered")

    def same(window: Column, other: Column) -> Column:
        return F.coalesce(window["h"] == F.get(pairs, other)["h"], F.lit(False))

    starts = ordered.withColumn(
        "_starts",
        F.sort_array(F.transform(F.filter(pairs, lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["i"])),
    ).drop("_ordered")
    begin = F.col("_starts")
    covered = F.transform(
        begin, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(begin, i + 1) - s, F.lit(WINDOW))).cast("long"))
    return starts.select(
        *carried, "n_words", *counts, "n_dup_lines", "n_doubled_words",
        F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def with_measures(statistics: DataFrame) -> DataFrame:
    """Add the measures the rules test; a text without words has zeros."""
    return statistics.withColumns({
        name: F.when(F.col("n_words") > 0, F.expr(formula).cast("double")).otherwise(0.0)
        for name, formula in MEASURES.items()
    })


def base_failed() -> Column:
    """Too short, or more than a fifth of the words lie in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _all(conditions: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in conditions), F.lit(True))


def _gain(low: int, good: int, low_now: int, good_now: int) -> float:
    """Information gained about low quality when (low, good) documents shrink to (low_now, good_now)."""
    if not low_now:
        return 0.0
    return low_now * (math.log2(low_now / (low_now + good_now)) - math.log2(low / (low + good)))


def _cuts_passed(value: Column, points: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, points)), lambda point: point <= value))


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Add the threshold with the largest gain until no good document is left or nothing improves."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        binned = F.explode(F.array(*[
            F.struct(F.lit(name).alias("measure"), _cuts_passed(F.col(name), points).alias("bin"))
            for name, points in cuts.items()
        ]))
        counts = (rows.where(_all(rule)).select("low", binned.alias("b")).groupBy("b.measure", "b.bin")
                  .agg(F.sum("low").alias("low"), F.sum(1 - F.col("low")).alias("good")).collect())
        best, choice = 1e-9, None
        for name, points in cuts.items():
            own = {r["bin"]: (r["low"], r["good"]) for r in counts if r["measure"] == name}
            low, good = (sum(v[k] for v in own.values()) for k in (0, 1))
            if not low or not good:
                continue
            below_low = below_good = 0
            for k, point in enumerate(points):
                below_low += own.get(k, (0, 0))[0]
                below_good += own.get(k, (0, 0))[1]
                for above, a, b in ((False, below_low, below_good), (True, low - below_low, good - below_good)):
                    gain = _gain(low, good, a, b)
                    if gain > best:
                        best, choice = gain, Condition(name, above, point)
        if choice is None:
            break
        rule += (choice,)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The leading part of ``rule`` that separates the pruning documents best, with its low and good counts."""
    parts = [rule[:k] for k in range(1, len(rule) + 1)]
    sums = rows.agg(*[
        F.coalesce(F.sum(F.when(_all(part), value)), F.lit(0)).alias(f"{name}{k}")
        for k, part in enumerate(parts) for name, value in (("low", F.col("low")), ("good", 1 - F.col("low")))
    ]).first()
    scored = [(part, sums[f"low{k}"], sums[f"good{k}"]) for k, part in enumerate(parts)]
    return max(scored, key=lambda s: ((s[1] - s[2]) / max(s[1] + s[2], 1), s[1]))


def learn_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn the ordered rules from ``labels`` (doc_id, quality: 0 is low, 1 is good).

    At most ``MAX_LABELS`` labelled documents are used.  The driver sees counts per threshold only.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", (1 - F.col("quality")).cast("long").alias("low"))
    rows = with_measures(statistics).join(known, "doc_id").where(~base_failed())
    rows = stored(rows.select("low", F.xxhash64("doc_id").alias("draw"), *MEASURES), "quality-labels")
    total = rows.count()
    if total > MAX_LABELS:
        rows = rows.where(F.pmod("draw", F.lit(1 << 20)) < int(MAX_LABELS / total * (1 << 20)))
    quantiles = rows.agg(*[F.percentile_approx(name, QUANTILES, 10_000).alias(name) for name in MEASURES]).first()
    cuts = {name: sorted(set(quantiles[name] or [])) for name in MEASURES}
    cuts = {name: own for name, own in cuts.items() if own}
    rules: list[Rule] = []
    for_growing = F.pmod(F.shiftright("draw", 20), F.lit(3)) > 0
    while cuts and len(rules) < MAX_RULES:
        rule = _grow(rows.where(for_growing), cuts)
        if not rule:
            break
        rule, low, good = _prune(rows.where(~for_growing), rule)
        if low < MIN_COVER or low < MIN_PRECISION * (low + good):
            break
        rules.append(rule)
        rows = rows.where(~_all(rule))
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that covers a document; null if none does."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        verdict = F.when(_all(rule), number).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its statistics, ``base_failed``, the first matching ``rule`` and ``kept``."""
    statistics = stored(text_statistics(docs, "doc_id"), "quality-statistics")
    rules = learn_rules(statistics, labels)
    judged = with_measures(statistics).withColumns({"base_failed": base_failed(), "rule": first_rule(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    Each row is stored once beside its statistics; the rules are learned from the statistics
    and then filter that table, so no text is measured twice or shuffled.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "text")
    measured = stored(text_statistics(rows, "_row"), "quality-documents")
    rules = learn_rules(measured.withColumn("doc_id", F.col("_row.doc_id")), labels)
    return with_measures(measured).where(~base_failed() & first_rule(rules).isNull()).select("_row.*")
