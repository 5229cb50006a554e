"""Vector search, mixing, archives and page text, each against a plain version on small made-up rows."""

import base64
import hashlib
import math
import time
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retail_staging.llm import html_text, mixing, permutation_index, queries, warc


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "SHARD_ROWS", 1500)
    monkeypatch.setattr(permutation_index, "QUERY_ROWS", 60)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 24)).astype("f4")
    vectors[7] = vectors[8] = vectors[20]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24), (9060, [None] * 24), (9080, [1.0]), (9100, [float("inf")] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = permutation_index.nearest(table, table.where("vec_id % 40 = 0"), 10).collect()
    exact = vectors.astype("f8")
    hits = 0
    for query in range(0, 4000, 40):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r.score - exact[query] @ exact[r.vec_id]) < 1e-9 for r in own)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len({r.vec_id for r in own} & set(np.argsort(-scores, kind="stable")[:10].tolist()))
    assert len(found) == 1000 and hits >= 900
    assert permutation_index.nearest(table.limit(0), table.limit(0)).count() == 0
    few = permutation_index.nearest(table.where("vec_id < 3"), table.where("vec_id = 0")).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]


def test_full_shards_keep_nine_of_ten_neighbours():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(4096, 64)) * np.exp(0.25 * rng.normal(size=(4096, 1)))
    ids, asked = np.arange(4096), np.arange(200)
    scores = vectors[asked] @ vectors.T
    scores[asked, asked] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :20]
    found = permutation_index.search_shard(ids, vectors, asked, vectors[asked], vectors[-permutation_index.PIVOTS:], 20)
    assert len(found) == 4000 and sum(hit in nearest[query] for query, hit, _ in found) >= 3600


def test_exponent_meets_its_limits():
    shares = [0.6, 0.3, 0.1]
    exponent = mixing.find_exponent(shares, max_repeats=2.0)
    assert math.isclose(max(mixing.repeats(shares, exponent)), 2.0, rel_tol=1e-6)
    target = mixing.entropy(mixing.weights(shares, 0.5))
    assert math.isclose(mixing.find_exponent(shares, 100.0, target), 0.5, abs_tol=1e-6)
    assert mixing.find_exponent([0.5, 0.5]) == 0.0


def test_mixture_uses_every_document_and_meets_the_weights(spark, documents):
    draw = Random(1)
    rows = [(k, "word " * draw.randint(1, 9), "abbccccccccccccc"[k % 16]) for k in range(16_000)] + [(20_000, None, None), (20_001, "", "empty")]
    docs = documents(*rows)
    used = mixing.mix(docs).select("row.*", "pass", "place").withColumn("tokens", mixing.count_words()).cache()
    assert used.select("doc_id").distinct().count() == len(rows)
    assert used.groupBy("doc_id", "pass").count().where("count > 1").count() == 0
    assert used.where("place < 0 or place > 1").count() == 0
    before = {r.source: r.n for r in docs.withColumn("tokens", mixing.count_words()).groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
    after = {r.source: r.n for r in used.groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
    assert after["c"] == before["c"] and 1.97 <= after["a"] / before["a"] <= 2.0
    shares = [before[s] / sum(before[t] for t in "abc") for s in "abc"]
    wanted = mixing.repeats(shares, mixing.find_exponent(shares))
    assert abs(after["b"] / before["b"] - wanted[1]) < 0.03
    assert mixing.mix(docs.limit(0)).count() == 0


def test_sources_without_spaces_weigh_as_much_as_their_tokens(spark, documents, tmp_path):
    spaced = [(k, "river stone paper green " * 5, "spaced") for k in range(3000)]
    joined = [(k, "river,stone,paper,green," * 5, "joined") for k in range(3000, 6000)]
    docs = documents(*spaced, *joined)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for mixed in (queries.mix_document_sources(spark, str(tmp_path)), corpus_pipeline.mix_sources(spark, docs, str(tmp_path))):
        used = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
        tokens = {"spaced": 3000 * 21, "joined": 3000 * 40}
        assert used["joined"] == 3000 and abs(used["spaced"] / 3000 - tokens["joined"] / tokens["spaced"]) < 0.1


@pytest.mark.parametrize("least", [0, 3])
def test_archive_round_trip(spark, tmp_path, least):
    rows = [(1, "http://a/é", "ab"), (2, "http://b", "<p>long page</p>"), (5, None, "<p>long page</p>"), (3, "x\r\ny", None), (4, "", ""), (7, "u", "ab"),
            (7, "u", "ab"), (None, "n", "<p>long page</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "archive"), min_bytes=least)
    found = warc.read_archive(spark, str(tmp_path / "archive")).collect()
    assert len(found) == len(rows)
    held = [(p, (h or "").encode()) for p, _, h in rows]
    for r in found:
        payload = bytes(r.payload)
        assert (r.page_id, payload) in held
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and r.payload_bytes == len(payload)
        newest = max(p for p, h in held if h == payload and p is not None)
        revisit = len(payload) >= least and r.page_id != newest
        assert (r.record_type, r.refers_to) == (("revisit", newest) if revisit else ("response", None))
        assert r.header.startswith("WARC/1.0\r\n") and r.header.endswith("\r\n\r\n") and r.header.count("\r\n\r\n") == 1
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 3


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li>Home</ul></nav><div class="cookie-notice">We use</div>
<article><header><h1>A &amp; B</h1></header><p>One\n <b>bold</b>text<br>next<p>Two &eacute;<script>var x="</p>";</script><form>name<input></form>
<div id="comments"><p>First!</div></article><aside>More</aside><footer>&copy; x</footer></body></html>"""


def test_article_blocks():
    assert html_text.text_blocks(PAGE) == (["A & B", "One boldtext next", "Two é"], [False] * 3)
    assert html_text.text_blocks(None) == ([], [])


@pytest.mark.parametrize("html, lines", [
    ("<html><head><title>t</title><meta charset=x><article><h1>A</h1><p>Text</article>", ["A", "Text"]),
    ("<head><title>t</title>Text", ["Text"]),
    ('<div class="content has-sidebar"><article><p>Text</article></div>', ["Text"]),
    ('<article><p class="promo">Buy now<p>Real text<ul><li class="ad">Buy<li>Item</ul></article>', ["Real text", "Item"]),
    ('<article><p>Text<p class="share-price">Up 3%</article>', ["Text", "Up 3%"]),
    ("<div>The page's own long text</div><article><p>A card</article>", ["The page's own long text", "A card"]),
    ("<article><p>One <b>two<p>three</b> four<div>five</article>", ["One two", "three four", "five"]),
    ('<article>Text<section class="comment-list"><p>First!</section><table><tr><td>a<td>b<tr><td>c</table></article>', ["Text", "a", "b", "c"]),
])
def test_blocks_of_valid_pages(html, lines):
    assert html_text.text_blocks(html)[0] == lines


def test_time_to_read_a_page_grows_with_its_length():
    def seconds(n):
        began = time.process_time()
        for _ in range(3):
            html_text.text_blocks("<div><b><p>x</i></em></section>" * n)
        return time.process_time() - began

    assert seconds(16000) < 4 * 3 * seconds(4000)


def test_differencing_settles_what_structure_leaves_open(spark):
    def page(k, extra=""):
        return f'<div>Own text of page {k}, at some length</div><article>Card of another page</article>{extra}'

    named = '<article><p>Long text {0} {0}<p>quoted on both<p class="share-line">Tell your friends</p><p class="share-price">Up {0}%</article>'
    rows = [(k, f"http://h/{k}", page(k)) for k in range(1, 5)] + [(k, f"http://i/{k}", named.format(k)) for k in (5, 6)]
    rows += [(None, "http://j/1", page(7)), ((1 << 53) + 1, "http://j/2", page(8))]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert found == {k: f"Own text of page {k}, at some length" for k in range(1, 5)} | {
        k: f"Long text {k} {k}\n\nquoted on both\n\nUp {k}%" for k in (5, 6)} | {
        None: "Own text of page 7, at some length", (1 << 53) + 1: "Own text of page 8, at some length"}


def test_shared_lines_are_a_longest_common_subsequence():
    draw = Random(3)
    for _ in range(300):
        a, b = ([draw.choice("abcd") for _ in range(draw.randint(0, 12))] for _ in range(2))
        lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                lengths[i + 1][j + 1] = lengths[i][j] + 1 if x == y else max(lengths[i][j + 1], lengths[i + 1][j])
        found = html_text.shared_lines(a, b)
        assert len(found) == lengths[-1][-1]
        rest = iter(b)
        assert all(a[k] in rest for k in sorted(found))


def test_neighbouring_pages_lose_what_they_share(spark):
    def page(k):
        return f"<body><div>Shop of things</div><p>Text number {k}<p>Call us now</body>"

    rows = [(k, f"http://h/{k:03}", page(k)) for k in range(100)] + [
        (200, "http://alone/x", page(200)), (201, None, None), (202, "http://a/1?q", PAGE), (203, "http://a/2#t", PAGE), (204, "http://c/1", page(9)), (205, "http://c/2", page(9))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    found = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert len(found) == len(rows)
    assert all(found[k] == f"Text number {k}" for k in range(100))
    assert found[200] == "Shop of things\n\nText number 200\n\nCall us now" and found[201] == ""
    assert found[202] == found[203] == "A & B\n\nOne boldtext next\n\nTwo é"
    assert found[204] == found[205] == "Shop of things\n\nText number 9\n\nCall us now"
    assert html_text.main_text(pages.limit(0)).count() == 0
