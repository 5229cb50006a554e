"""Main text of web pages: page structure first, then differencing against the page with the nearest URL.

Each page is read into text blocks; menus, headers, footers, sidebars, notices, adverts,
forms, scripts and reader comments are left out by their tags and class names.  Structure leaves some blocks in doubt: those of
a page without an article of its own, and those in an element whose name only resembles such a part.
Pages with such blocks are ordered with all others by host and URL path, and compared with the nearest page of the same host.  The
longest common subsequence of their blocks is what the site prints on both, and blocks in doubt that belong to it are deleted.

Blocks that are not in doubt stay, so copies of an article and passages quoted on two pages survive.  A page
whose blocks are all on its neighbour is a copy of it and stays whole too.

Only addresses are sorted.  A page's blocks move to another task only where they are compared, and no task
holds a host, so one with a third of all pages is spread like any other.

Defined results: a null or empty html has an empty text; pages without a URL form a host of their own;
repeated rows are compared like any other; no pages give no rows.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from retail_staging.llm.common import map_slices, stored

#: Elements that never hold main text.
LEFT_OUT = {"head", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "svg", "object",
            "button", "select", "textarea", "dialog", "menu"}
#: Words of a class, id or role that name such a part of a page, and words that say nothing beside them.
PART_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
                 "consent footer menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor "
                 "sponsored subscribe widget".split())
NEUTRAL_NAMES = set("area bar block body bottom box button buttons container content inner item items left links list main outer primary "
                    "reader right secondary section site top user wrap wrapper".split())
ARTICLE = {"article", "main"}
#: Elements whose text runs on within a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that may stand in a head; any other one ends it.
IN_HEAD = {"html", "head", "title", "base", "link", "meta", "style", "script", "noscript", "template"}
#: Open elements that end where one of these begins.  Every other block ends an open paragraph.
ENDS = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"},
        "tr": {"p", "td", "th", "tr"}, "tbody": {"p", "td", "th", "tr", "thead", "tbody"}, "option": {"option"}}


def named_part(names: str) -> str:
    """Whether class names say that an element is no main text: "yes", "perhaps" or ""."""
    found = ""
    for name in names.lower().split():
        words = set(re.split("[_-]+", name))
        if words & PART_NAMES:
            if words <= PART_NAMES | NEUTRAL_NAMES:
                return "yes"
            found = "perhaps"  # as in has-sidebar or share-price
    return found


class _Element(NamedTuple):
    tag: str
    out: bool = False  # left out
    article: bool = False
    doubt: bool = False  # left out, if its name says what it seems to


class _Blocks(HTMLParser):
    """Text blocks in page order, each with whether it stands in an article and whether its element's name casts doubt on it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, bool]] = []
        self.parts: list[str] = []
        self.open = [_Element("")]
        self.places: dict[str, list[int]] = defaultdict(list)  # of each tag's open elements
        self.outer = [0]  # places of open elements that are not inline

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.open[-1].article, self.open[-1].doubt))
        self.parts = []

    def _close(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()
        while self.outer[-1] >= place:
            self.outer.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.places["head"] and tag not in IN_HEAD:
            self._close(self.places["head"][-1])
        if tag not in INLINE:
            self.flush()
            while self.open[self.outer[-1]].tag in ENDS.get(tag, {"p"}):
                self._close(self.outer[-1])
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        around = self.open[-1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        part = named_part(names) if names and tag not in ("html", "body", *ARTICLE) else ""
        article = around.article or tag in ARTICLE
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.outer.append(len(self.open))
        self.open.append(_Element(tag, around.out or tag in LEFT_OUT or tag == "header" and not article or part == "yes", article,
                                  part == "perhaps" or around.doubt and tag not in ARTICLE))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in LEFT_OUT:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        places = self.places[tag]
        # an inline end tag does not reach out of its block
        if places and (tag not in INLINE or places[-1] > self.outer[-1]):
            self._close(places[-1])

    def handle_data(self, data: str) -> None:
        if data.strip() and self.places["head"] and self.open[-1].tag == "head":
            self._close(self.places["head"][-1])
        if not self.open[-1].out:
            self.parts.append(data)


def text_blocks(html: str | None) -> tuple[list[str], list[bool]]:
    """The blocks that may be main text, and which of them are in doubt.

    An article that holds at least half of the text is the page's own, and only names can cast doubt on its blocks.  Otherwise
    an article may be a card for another page, and all blocks are in doubt.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    marked = [(text, doubt) for text, article, doubt in parser.blocks if article]
    if marked and 2 * sum(len(text) for text, _ in marked) >= sum(len(text) for text, *_ in parser.blocks):
        return [text for text, _ in marked], [doubt for _, doubt in marked]
    return [text for text, *_ in parser.blocks], [True] * len(parser.blocks)


def shared_lines(own: list, other: list) -> set[int]:
    """Indexes in ``own`` of a longest common subsequence with ``other``.

    Equal lines are pairs of positions; the longest rising chain of pairs is found by bisection.
    """
    places: dict[str, list[int]] = {}
    for k, line in enumerate(other):
        places.setdefault(line, []).append(k)
    ends: list[int] = []
    chains: list[tuple] = []
    for k, line in enumerate(own):
        for place in reversed(places.get(line, ())):
            at = bisect_left(ends, place)
            link = (k, chains[at - 1] if at else None)
            if at == len(ends):
                ends.append(place)
                chains.append(link)
            else:
                ends[at], chains[at] = place, link
    found, link = set(), chains[-1] if chains else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def _ordered(pages: DataFrame) -> DataFrame:
    """Number the pages densely by host and path: sorted ranges, each shifted by the rows of those before it."""
    order = ["host", "path", "page_id", "_row"]
    ranged = stored(pages.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()), "html-order")
    ranges = ranged.groupBy(F.shiftright("_at", 33).alias("_range")).count().collect()
    before, shifts = 0, []
    for r in sorted(ranges):
        shifts.append((r["_range"], before))
        before += r["count"]
    shift = ranged.sparkSession.createDataFrame(shifts, "_range long, _before long")
    row = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before")
    return ranged.withColumn("_range", F.shiftright("_at", 33)).join(F.broadcast(shift), "_range").withColumn("_at", row).drop("_range", "_before")


@F.pandas_udf(IntegerType())
def _common_length(paths: pd.Series, others: pd.Series) -> pd.Series:
    return pd.Series([len(commonprefix(pair)) for pair in zip(paths, others)], dtype="int32")


@F.pandas_udf(StringType())
def _own_text(pages: pd.Series, digests: pd.Series, doubts: pd.Series, neighbours: pd.Series) -> pd.Series:
    """Each page's lines without those in doubt that it shares with its neighbour; a page that shares all lines keeps them."""
    texts = []
    for lines, own, doubt, others in zip(pages, digests, doubts, neighbours):
        shared = set() if others is None else shared_lines(list(own), list(others))
        kept = [line for k, line in enumerate(lines) if k not in shared or not doubt[k]]
        texts.append("\n\n".join(lines if len(shared) == len(lines) else kept))
    return pd.Series(texts, dtype="object")


def _nearest(pages: DataFrame) -> DataFrame:
    """For each page with blocks in doubt, the next page of its host in order whose path has more in common with its own."""
    placed = _ordered(pages.select("_row", "host", "path", "page_id", "certain"))
    beside = F.explode(F.array(F.col("_at") - 1, F.col("_at") + 1)).alias("_near_at")
    others = placed.select(F.col("_at").alias("_near_at"), F.col("host").alias("_near_host"), F.col("path").alias("_near_path"),
                           F.col("_row").alias("_near"))
    pairs = placed.where("not certain").select("_row", "host", "path", beside).join(others, "_near_at").where("host = _near_host")
    pairs = pairs.withColumn("_common", _common_length("path", "_near_path"))
    return pairs.groupBy("_row").agg(F.max_by("_near", F.struct("_common", -F.col("_near_at"))).alias("_near"))


def main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, the main ``text`` and its length ``n_chars``."""

    def read(rows: pd.DataFrame) -> pd.DataFrame:
        found = [text_blocks(html) for html in rows["html"]]
        return rows[["page_id", "url"]].assign(lines=[lines for lines, _ in found], doubts=[doubts for _, doubts in found])

    plain = F.regexp_replace(F.coalesce("url", F.lit("")), "^[a-zA-Z]+://|[?#].*$", "")
    blocks = map_slices(pages.select("page_id", "url", "html"), read, "page_id long, url string, lines array<string>, doubts array<boolean>")
    held = stored(blocks.withColumns({
        "host": F.lower(F.substring_index(plain, "/", 1)), "path": plain, "certain": ~F.exists("doubts", lambda d: d),
        "_row": F.monotonically_increasing_id()}), "html-pages")
    digests = F.transform("lines", lambda line: F.xxhash64(line))
    settled = held.where("certain").select("page_id", "url", F.array_join("lines", "\n\n").alias("text"))
    nearest = stored(_nearest(held), "html-nearest")  # a stored table has a known size: Spark broadcasts it only if it is small
    neighbours = nearest.join(held.select(F.col("_row").alias("_near"), digests.alias("_near_digests")), "_near")
    others = held.where("not certain").join(neighbours, "_row", "left").select(
        "page_id", "url", _own_text("lines", digests, "doubts", "_near_digests").alias("text"))
    return settled.unionByName(others).withColumn("n_chars", F.length("text").cast("long"))
