"""License scans: fixed phrases, and an exact set-similarity join of text blocks with license templates.

A block matches a template if it holds at least ``CONTAINED`` of the template's distinct words, and the words that name the
license in a row.  The words of the templates are ordered by their frequency in the whole corpus, rarest first.  A match
must hold one of the first words of a template in that order (prefix filter), enough distinct words
(length filter) and, where it holds the first shared word, enough words around it that the template has from that one on
(positional filter).  Few blocks pass, and those are compared in full, so the join finds every match.

Blocks are windows that slide over the words of the whole text, across line breaks, each twice as long as the template
it is compared with: wider ones would join a statement to common words of the next sentence, such as the German "mit".
The templates are a fixed list, so what each task holds of them is bounded.

Defined results: a null or empty text has no words, places or labels, and the score 0.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_staging.llm.common import map_slices

#: Phrases and the labels they stand for.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Statements and grants of common licenses, with their labels.  Words in brackets have to stand in a row.
TEMPLATES = {
    "released under the [mit license]": "mit",
    "licensed under the [mit license]": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the [apache license] version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu [general public license]": "gpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "this source code form is subject to the terms of the [mozilla public license]": "mpl",
    "licensed under a [creative commons] attribution license": "cc-by",
    "licensed under [cc by nc] 4 0": "cc-by-nc",
    "licensed under [cc by sa] 4 0": "cc-by-sa",
    "dedicated to the public domain under cc0": "cc0",
}
CONTAINED = 0.9
#: Lower-cases A-Z and turns every other byte outside words, into a blank.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def word_frequencies(docs: DataFrame) -> dict[bytes, int]:
    """How often each template word stands in the corpus."""
    known = {word for template in TEMPLATES for word in words_of(template)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(filter(known.__contains__, words_of(text)))
        if total:
            yield pd.DataFrame({"word": [w.decode() for w in total], "n": list(total.values())})

    counts = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {row["word"].encode(): row["n"] for row in counts}


class Templates:
    """The templates in frequency order, posted under the words of their prefixes."""

    def __init__(self, frequencies: dict[bytes, int], contained: float = CONTAINED):
        self.order = lambda word: (frequencies.get(word, 0), word)
        self.posts: dict[bytes, list[tuple[int, int]]] = {}
        self.words, self.labels, self.needed, self.named = [], [], [], []
        for template, label in TEMPLATES.items():
            words = sorted(set(words_of(template)), key=self.order)
            needed = math.ceil(contained * len(words))
            for place, word in enumerate(words[: len(words) - needed + 1]):
                self.posts.setdefault(word, []).append((len(self.words), place))
            self.words.append(words)
            self.labels.append(label)
            self.needed.append(needed)
            self.named.append(b" %b " % b" ".join(words_of(template.partition("[")[2].partition("]")[0])))

    def matches(self, words: list[bytes]) -> Iterator[tuple[str, float]]:
        """Label and share of every template whose words stand together in ``words``, within twice its length."""
        for at, word in enumerate(words):
            for template, place in self.posts.get(word, ()):
                own, needed = self.words[template], self.needed[template]
                reach = 2 * len(own)
                around = words[max(0, at - reach + 1) : at + reach]
                # a match that first holds this word has all its words from here on in the order
                if len(around) < needed or len(set(own[place:]).intersection(around)) < needed:
                    continue
                for k in range(max(1, len(around) - reach + 1)):
                    block = around[k : k + reach]
                    shared = len(set(own).intersection(block))
                    if shared >= needed and (self.named[template] == b"  " or self.named[template] in b" %b " % b" ".join(block)):
                        yield self.labels[template], shared / len(own)


def scan(text: str | None, templates: Templates) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        sought = b" " + phrase.encode() + b" "
        at, counted, place = joined.find(sought), 0, 0
        while at >= 0:
            place += joined.count(b" ", counted, at)
            counted = at
            places.append(place)
            base.add(label)
            at = joined.find(sought, at + 1)
    labels, score = set(base), float(bool(base))
    if not templates.posts.keys().isdisjoint(words):
        for label, share in templates.matches(words):
            labels.add(label)
            score = max(score, share)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score)


def license_scan(docs: DataFrame) -> DataFrame:
    """Per document: its words, the places of the phrases, both sets of labels and the best score."""
    frequencies = word_frequencies(docs)
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        templates = Templates(frequencies)
        found = pd.DataFrame([scan(text, templates) for text in rows["text"]], columns=columns)
        found = found.astype({"first_word": "Int64", "last_word": "Int64"})
        found.insert(0, "doc_id", rows["doc_id"].to_numpy())
        return found

    schema = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")
    return map_slices(docs.select("doc_id", "text"), search, schema)
