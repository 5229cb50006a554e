"""Packing: documents become token sequences of a fixed length with little padding.

Each document is tokenized whole and cut into pieces of at most one sequence.  The pieces
are dealt at random into groups of bounded size, and each group is packed on its own by
first-fit decreasing: the longest piece goes first, into the first sequence with room.  A
tournament tree over the free room of the sequences finds that one in logarithmic time.

Only the pieces' positions, lengths and checksums are stored and shuffled, never the tokens.

Defined results: a null or empty text has one piece, the end token; repeated documents are
packed one by one; no documents give no pieces.
"""

from __future__ import annotations

import re
import zlib
from array import array
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from retail_staging.llm.common import map_slices, stored

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
#: Pieces packed together in one task.
GROUP_ROWS = 20_000
#: Entries of a worker's table of known words.
MAX_WORDS = 200_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


BEYOND_LATIN = re.compile("[^\x00-\xff]")
#: The tokenizer's own split into words, for lower-case text within Latin-1.
SPLIT = re.compile(
    "'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]|[^\\t-\\r \x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼½¾]+")


class WordIds(dict):
    """Token ids (little-endian 32 bits each) of the words a tokenizer splits texts into.

    Tokens never cross words, so a text within Latin-1 is the ids of its words side by side, and each
    word is tokenized once.  A full table is dropped, which bounds its memory.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {k: as_bytes.pre_tokenize_str(chr(k))[0][0] for k in range(256)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        spelled = word if word.isascii() and word.isalpha() else word.translate(self.spelling)
        self[word] = ids = array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()
        return ids

    def ids(self, text: str | None) -> bytes:
        """Ids of the whole text; one beyond Latin-1, or with an added token's name, goes to the tokenizer."""
        text = text or ""
        if BEYOND_LATIN.search(text) or any(name in text for name in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, SPLIT.findall(text.lower())))


@cache
def word_ids(vocabulary: str) -> WordIds:
    """The table of this Python worker."""
    return WordIds(vocabulary)


def count_tokens(tokenizer_file: str, text: str = "text") -> Column:
    """Tokens of each text, without the end token."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        table = word_ids(vocabulary)
        return pd.Series([len(table.ids(t)) // 4 for t in texts], dtype="i8")

    return count(text)


def pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """Cut each document's ids, ended by ``end``, into pieces of at most ``length``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        table, out = word_ids(vocabulary), []
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            ids = memoryview(table.ids(text) + end.to_bytes(4, "little"))
            total = len(ids) // 4
            for start in range(0, total, length):
                own = ids[4 * start : 4 * (start + length)]
                out.append((doc_id, start, len(own) // 4, zlib.crc32(own), total))
        return pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return map_slices(docs.select("doc_id", "text"), cut, PIECES)


def first_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each size, taken in order: the first bin with room, found by a tournament tree.

    Leaves hold the free room of the bins, inner nodes the larger room of their two children.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins = np.empty(len(sizes), np.int64)
    for k, size in enumerate(sizes.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[k] = node - leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def pack(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS, end: int = END_TOKEN,
         group_rows: int = GROUP_ROWS) -> DataFrame:
    """Per piece: its document's ids before it, its length and checksum, and its sequence and offset there."""
    cut = stored(pieces(docs, tokenizer_file, length, end).withColumn("draw", F.rand(7)), "packing-pieces")
    groups = max(1, -(-cut.count() // group_rows))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "draw"], ascending=[False, True], ignore_index=True)
        bins = first_fit(rows["length"].to_numpy(), length)
        rows["sequence_id"] = (rows["group"].to_numpy("i8") << 32) + bins
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns=["draw", "group"])

    grouped = cut.withColumn("group", F.floor(F.col("draw") * groups).cast("long"))
    return grouped.groupBy("group").applyInPandas(fill, f"{PIECES}, sequence_id long, offset long")
