"""Token counts from a finite-state transducer compiled from a piece vocabulary.

The tokenizer joins characters to pieces, best score first.  Its result for a text is the only row of pieces in
which every two neighbours, tokenized by themselves, come out as these two.  So the transducer's state is the last piece of what
it has read.  At each character the next state is the piece that ends there and may stand beside the
state before it, and the transition emits one token more than that state had.  Which pieces may stand side by side is compiled
from the scores when two first meet.

No piece holds a word mark after another character, or a line break beside anything, so tokens never cross such
places: the transducer is in its first state again.  Runs between two such places repeat a lot; the tokens of short ones are
kept in a table of bounded size.

A long text is read in chunks that may be cut anywhere.  The state map of a chunk is its
open first run, the tokens emitted after it and its open last run; maps compose
associatively, so a scan over neighbouring pairs gives the count of the whole text.

Defined results: a null text counts as an empty one, with no bytes and no tokens.
"""

from __future__ import annotations

import re
from functools import cache
from typing import NamedTuple

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_staging.llm.common import map_slices

MARK = "▁"
RUN = re.compile(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")
CHUNK_CHARS = 1 << 16
#: Runs kept with their tokens, their longest length, and pairs of pieces kept.  A full table is dropped and filled anew.
MAX_RUNS, MAX_RUN_CHARS, MAX_PAIRS = 1_000_000, 64, 1_000_000
MAX_TOKENS = 4096
TWO = (2,)


class StateMap(NamedTuple):
    """What a chunk does from any state: ``tokens`` is None if it never passes a boundary."""

    head: str
    tokens: int | None = None
    tail: str = ""


class Transducer(dict):
    """Tokens emitted by each run between two boundaries."""

    def __init__(self, model: bytes):
        super().__init__()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        own = [k for k in range(len(pieces)) if not (pieces.is_control(k) or pieces.is_unknown(k) or pieces.is_byte(k) or pieces.is_unused(k))]
        self.scores = {pieces.id_to_piece(k): pieces.get_score(k) for k in own}
        if crossing := [p for p in self.scores if len(RUN.findall(p)) > 1]:
            raise ValueError(f"pieces cross a boundary: {crossing[:5]}")
        longer: dict[str, set[int]] = {}
        for piece in self.scores:
            if len(piece) > 2:
                longer.setdefault(piece[-3:], {2}).add(len(piece))
        #: Lengths of the pieces of three or more characters that end with these three, longest first, and two.
        self.lengths = {end: sorted(found, reverse=True) for end, found in longer.items()}
        self.beside: dict[tuple[str, str], bool] = {}

    def stands(self, left: str, right: str) -> bool:
        """Whether the two pieces (the first may be empty) come out as they are when tokenized by themselves."""
        parts, score_of = [*left, *right], self.scores.get
        middle = len(left)  # parts of the first piece
        scores = [score_of(a + b) for a, b in zip(parts, parts[1:])]
        while True:
            best, at = None, -1
            for k, score in enumerate(scores):
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return len(parts) == (2 if left else 1)
            if at == middle - 1:  # they grow together
                return False
            middle -= at < middle
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score_of(parts[at - 1] + parts[at])
            if at < len(scores):
                scores[at] = score_of(parts[at] + parts[at + 1])

    def tokens(self, run: str) -> int:
        """Read a run character by character."""
        scores, beside, lengths = self.scores, self.beside, self.lengths
        states, counts = [""], [0]
        for end in range(1, len(run) + 1):
            for length in lengths.get(run[end - 3 : end], TWO) if end > 2 else TWO[: end - 1]:
                piece = run[end - length : end]
                if piece not in scores or length > end:
                    continue
                pair = (states[end - length], piece)
                fits = beside.get(pair)
                if fits is None:
                    if len(beside) >= MAX_PAIRS:
                        beside.clear()
                    fits = beside[pair] = self.stands(*pair)
                if fits:
                    states.append(piece)
                    counts.append(counts[end - length] + 1)
                    break
            else:  # the character stays alone; one that is no piece is written as its bytes
                alone = run[end - 1]
                states.append(alone)
                counts.append(counts[end - 1] + (1 if alone in scores else len(alone.encode("utf-8", "replace"))))
        return counts[-1]

    def __missing__(self, run: str) -> int:
        tokens = self.tokens(run)
        if len(run) <= MAX_RUN_CHARS:
            if len(self) >= MAX_RUNS:
                self.clear()
            self[run] = tokens
        return tokens

    def emitted(self, runs: list[str]) -> int:
        return sum(map(self.__getitem__, runs))

    def map_of(self, chunk: str) -> StateMap:
        runs = RUN.findall(chunk)
        return StateMap(runs[0], self.emitted(runs[1:-1]), runs[-1]) if len(runs) > 1 else StateMap(chunk)

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        """The state map of two neighbouring chunks."""
        if left.tokens is None and right.tokens is None:
            return self.map_of(left.head + right.head)
        if left.tokens is None:
            first, *runs = RUN.findall(left.head + right.head)
            return StateMap(first, self.emitted(runs) + right.tokens, right.tail)
        *runs, last = RUN.findall(left.tail + right.head)
        if right.tokens is None:
            return StateMap(left.head, left.tokens + self.emitted(runs), last)
        return StateMap(left.head, left.tokens + self.emitted([*runs, last]) + right.tokens, right.tail)

    def count(self, text: str | None, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of the whole text."""
        if not text:
            return 0
        marked = MARK + text.replace(" ", MARK)
        if len(marked) <= chunk_chars:
            return self.emitted(RUN.findall(marked))
        maps = [self.map_of(marked[k : k + chunk_chars]) for k in range(0, len(marked), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[k : k + 2]) if k + 1 < len(maps) else maps[k] for k in range(0, len(maps), 2)]
        whole = maps[0]
        return self[whole.head] + (0 if whole.tokens is None else whole.tokens + self[whole.tail])


@cache
def transducer(model: bytes) -> Transducer:
    """The transducer of this Python worker."""
    return Transducer(model)


def token_counts(docs: DataFrame, model_file: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and whether it has more than ``max_tokens``."""
    with open(model_file, "rb") as file:
        model = file.read()

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        machine = transducer(model)
        return rows[["doc_id", "n_bytes"]].assign(n_tokens=[machine.count(t) for t in rows["text"]])

    texts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = map_slices(texts, count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
