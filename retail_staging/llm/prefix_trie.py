"""The trie of conversation prefixes: which openings conversations share, and how many tokens sharing them saves.

Every distinct sequence of first turns is a node.  Equal conversations are counted once, and the distinct ones are sorted, so
that those below a node stand side by side.  Two neighbours are linked at the number of turns they share.  Taking the links
by falling depth, union-find joins the conversations below ever shorter prefixes: each join makes the
node at which two branches part, and the nodes between two joins have one child each.

Conversations are sorted over many tasks, and each task builds the forest of its range.  A node is final once its range holds all
conversations below it; only prefixes of a range's first and last conversation can reach into the next range.  Each
forest is contracted to these two, with what is known below their nodes, and the contracted ones are merged
in the same way, until one range is left.

Defined results: turns go by their number, nulls first, then by a digest of their content; null roles and texts are
empty; rows without a conv_id take no part; repeated turns are turns of their own; no conversations give no nodes.  One conversation's digests, 32 characters a turn, must
fit a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_staging.llm.common import stored

#: Characters of a turn's digest; a conversation's path is the digests of its turns in a row.
TURN = 32
#: Turns sorted by one task, and contracted conversations that one task may merge at the end.
RANGE_TURNS, LAST_MERGE = 400_000, 2000
#: Ids of equal conversations are joined in runs of this many consecutive ones (a power of two).
ID_RUN_BITS = 9

NODE = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
        "node string, parent string, parent_conv_id long")
#: What is known below a node besides its deeper nodes on the same path.
KNOWN = "depth int, n long, least long, children long, leaves long, saved long, ends string"
FOREST = f"part string, {NODE}, path string, words array<long>, known array<struct<{KNOWN}>>"
#: The smallest id of no conversations: no null, since ids beside nulls turn into floats in pandas.
LARGEST = (1 << 63) - 1
NO_ENDS = hashlib.sha256(b"").hexdigest()


class Below:
    """What lies below a node: conversations, smallest id, children, leaves, saved tokens and the ids that end there."""

    __slots__ = ("n", "least", "children", "leaves", "saved", "ends")

    def __init__(self, n=0, least=LARGEST, children=0, leaves=0, saved=0, ends=None):
        self.n, self.least, self.children, self.leaves, self.saved, self.ends = n, least, children, leaves, saved, ends

    def add(self, other: "Below") -> None:
        self.n += other.n
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends
        self.least = min(self.least, other.least)

    def state(self, depth: int) -> dict:
        return {"depth": depth, **{field: getattr(self, field) for field in self.__slots__}}


class Branch:
    """A run of neighbouring conversations joined below one node: its depth, what is below it, and what waits above it."""

    __slots__ = ("first", "last", "depth", "below", "above", "rows")

    def __init__(self, place: int, depth: int, known: dict[int, Below]):
        self.first = self.last = place
        self.depth, self.above = depth, known
        self.below = known.pop(depth, None) or Below()
        self.rows: list[int] = []


def shared_turns(a: str, b: str) -> int:
    """The number of first turns that two paths share."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * TURN] == b[: middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


def node_name(path: str, depth: int) -> str:
    return hashlib.sha256(path[: depth * TURN].encode()).hexdigest()[:TURN]


def build(paths: list[str], words: list, known: list[dict[int, Below]], final: bool, named: bool) -> tuple[list[list], list[tuple]]:
    """The nodes of a sorted range of distinct paths, and the contracted range: (path's place, [(depth, Below)]).

    ``known`` says what is below each path's nodes.  Without ``final``, prefixes of the first and last path stay open.
    With ``named``, nodes get names by which children built earlier find them.
    """
    end = len(paths) - 1
    branches = [Branch(k, len(path) // TURN, known[k]) for k, path in enumerate(paths)]
    joined = list(range(len(paths)))
    nodes: list[list] = []
    open_nodes: dict[int, list[tuple]] = {0: [], end: []}

    def find(k: int) -> int:
        while joined[k] != k:
            joined[k] = joined[joined[k]]
            k = joined[k]
        return k

    def finish(branch: Branch) -> Below | None:
        """Complete the branch's node; returns what it adds to its parent, unless it stays open."""
        below, depth, path = branch.below, branch.depth, paths[branch.first]
        if not final and (branch.first == 0 or branch.last == end):
            open_nodes[0 if branch.first == 0 else end].append((depth, below))
            name = node_name(path, depth) if branch.rows else None
            for row in branch.rows:
                nodes[row][8] = name
            branch.rows = []
            return None
        for row in branch.rows:
            nodes[row][9] = below.least
        leaves = below.leaves if below.children else 1
        saved = below.saved + ((below.n - 1) * int(words[branch.first][depth - 1]) if depth else 0)
        branch.rows = [len(nodes)]
        nodes.append([below.least, depth, below.n, below.children, leaves, saved, below.ends or NO_ENDS,
                      node_name(path, depth) if named else None, None, None])
        return Below(below.n, below.least, 1, leaves, saved)

    def climb(branch: Branch, depth: int) -> None:
        while branch.depth > depth:
            up = finish(branch)
            branch.depth -= 1
            branch.below = branch.above.pop(branch.depth, None) or Below()
            if up:
                branch.below.add(up)

    links = np.array([shared_turns(a, b) for a, b in zip(paths, paths[1:])], dtype=np.int64)
    for k in np.argsort(-links, kind="stable"):
        left, right = find(int(k)), find(int(k) + 1)
        a, b = branches[left], branches[right]
        climb(a, int(links[k]))
        climb(b, int(links[k]))
        a.below.add(b.below)
        a.first, a.last = min(a.first, b.first), max(a.last, b.last)
        if len(a.rows) < len(b.rows):
            a.rows, b.rows = b.rows, a.rows
        a.rows += b.rows
        if len(a.above) < len(b.above):
            a.above, b.above = b.above, a.above
        for depth, more in b.above.items():
            a.above.setdefault(depth, Below()).add(more)
        joined[right], branches[right] = left, None
    root = branches[find(0)]
    climb(root, 0)
    finish(root)
    return nodes, list(open_nodes.items())


def _forest(sorted_paths: DataFrame, final: bool, level: int) -> DataFrame:
    """Apply :func:`build` to every partition of ``sorted_paths`` (path, words, known)."""
    columns = [field.split()[0] for field in NODE.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        paths, words, known = [], [], []
        for batch in batches:
            paths.extend(batch["path"])
            words.extend(batch["words"])
            known += [{k["depth"]: Below(*(k[field] for field in Below.__slots__)) for k in of} for of in batch["known"]]
        if not paths:
            return
        nodes, contracted = build(paths, words, known, final, level > 0)
        part = f"{level}-{TaskContext.get().partitionId()}"
        for start in range(0, len(nodes), 10_000):
            # as objects, so that ids beside nulls stay whole numbers
            some = pd.DataFrame(nodes[start : start + 10_000], columns=columns, dtype=object)
            yield some.assign(part=part, path=None, words=None, known=None)[["part", *columns, "path", "words", "known"]]
        if not final:
            rows = [[part, *[None] * len(columns), paths[k], words[k], [below.state(depth) for depth, below in of]] for k, of in contracted]
            yield pd.DataFrame(rows, columns=["part", *columns, "path", "words", "known"], dtype=object)

    return stored(sorted_paths.mapInPandas(run, FOREST), f"trie-{level}")


def equal_conversations(paths: DataFrame) -> DataFrame:
    """Per distinct path of ``paths`` (conv_id, same: the path's digest): n, least and ends, the digest of its sorted ids.

    Runs of ids are joined to texts first, then each group's runs are digested in order, one at a time.
    """
    runs = paths.groupBy("same", F.shiftright("conv_id", ID_RUN_BITS).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("least"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        same, n, least, state = None, 0, 0, None
        for batch in batches:
            done = []
            for key, ids, count, smallest in zip(batch["same"], batch["ids"], batch["n"], batch["least"]):
                if key != same:
                    if state:
                        done.append((same, n, least, state.hexdigest()))
                    same, n, least, state = key, 0, smallest, hashlib.sha256()
                state.update((("," if n else "") + ids).encode())
                n += count
            yield pd.DataFrame(done, columns=["same", "n", "least", "ends"])
        if state:
            yield pd.DataFrame([(same, n, least, state.hexdigest())], columns=["same", "n", "least", "ends"])

    return runs.repartition("same").sortWithinPartitions("same", "run").mapInPandas(digest, "same string, n long, least long, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name further conversations that have no turns.  Returns per node: conv_id (the smallest
    below it), depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves, saved_tokens (words of the turn for
    every conversation but one, summed over all nodes below and the node itself) and ends_sha256 (of the ascending ids, joined by
    commas, of the conversations that end there).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, TURN)
    short = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).alias("t"))
    if conversations is not None:
        short = short.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id").distinct(), allowMissingColumns=True)
    ordered = short.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    path = F.array_join("t.digest", "")
    paths = stored(ordered.select("conv_id", path.alias("path"), F.col("t.words").alias("words"), F.sha2(path, 256).alias("same")), "trie-paths")
    once = paths.groupBy("same").agg(F.first("path").alias("path"), F.first("words").alias("words"))
    end = F.struct(F.size("words").alias("depth"), "n", "least", F.lit(0).cast("long").alias("children"), F.lit(0).cast("long").alias("leaves"),
                   F.lit(0).cast("long").alias("saved"), "ends")
    distinct = stored(once.join(equal_conversations(paths), "same").select("path", "words", F.array(end).alias("known")), "trie-distinct")

    held = distinct.agg(F.count("*").alias("paths"), F.sum(F.size("words") + 1).alias("turns")).first()
    waiting, left, size = distinct, held["paths"], held["turns"] or 0
    nodes, level = None, 0
    while left:
        last = left <= LAST_MERGE and size <= RANGE_TURNS or left < 16
        ranges = min(-(-size // RANGE_TURNS) + 1, left // 4)  # so that at most half as many paths are left
        forest = _forest((waiting.repartition(1) if last else waiting.repartitionByRange(ranges, "path")).sortWithinPartitions("path"), last, level)
        found = forest.where("path IS NULL")
        nodes = found if nodes is None else nodes.unionByName(found)
        if last:
            break
        waiting, level = forest.where("path IS NOT NULL").select("path", "words", "known"), level + 1
        held = waiting.agg(F.count("*").alias("paths"), F.sum(F.size("words") + 1).alias("turns")).first()
        left, size = held["paths"], held["turns"] or 0
    if nodes is None:
        nodes = distinct.sparkSession.createDataFrame([], FOREST)
    # A child whose parent stayed open in its range finds it by name. Each range asks once, so no name is on many rows.
    parents = nodes.where("node IS NOT NULL").select(F.col("node").alias("parent"), F.col("conv_id").alias("later"))
    asked = nodes.where("parent IS NOT NULL").select("part", "parent").distinct().join(parents, "parent")
    named = nodes.where("parent IS NOT NULL").join(asked, ["part", "parent"])
    return nodes.where("parent IS NULL").withColumn("later", F.lit(None).cast("long")).unionByName(named).select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "later").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
