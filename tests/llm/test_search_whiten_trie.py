"""Exact search, whitening and the prefix trie against brute force, on rows made up for the tests."""

import hashlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from retail_staging.llm import exact_search, prefix_trie, whitening
from retail_staging.llm.common import fixed_point

ODD = [(9000, None), (9020, [float("nan")] * 20), (9040, [None] * 20), (9060, [1.0]), (9080, [float("inf")] * 20), (9100, [])]


def vector_table(spark, vectors, odd=ODD):
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    return spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, rank int")


def test_exact_search_equals_comparing_everything(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", 500)
    monkeypatch.setattr(exact_search, "QUERY_ROWS", 20)
    monkeypatch.setattr(exact_search, "CANDIDATES", 100)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1200, 20)) * rng.gamma(1, size=(1200, 1))
    vectors[5], vectors[7:10], vectors[11] = 0, vectors[20], 1e7
    table = vector_table(spark, vectors)
    found = exact_search.nearest(table, table.where("vec_id % 30 = 0"), 6)
    whole = np.floor(vectors * 1024).astype(np.int64)
    expected = []
    for query in range(0, 1200, 30):
        scores = [sum(int(a) * int(b) for a, b in zip(whole[query], v)) for v in whole]
        best = sorted((-s, k) for k, s in enumerate(scores) if k != query)[:6]
        expected += [(query, n + 1, k, -s) for n, (s, k) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected


def test_exact_search_of_odd_inputs(spark):
    table = vector_table(spark, np.eye(3), [])
    assert exact_search.nearest(table.limit(0), table.limit(0)).count() == 0
    assert exact_search.nearest(table, table.limit(0)).count() == 0
    repeated = table.unionByName(table).unionByName(spark.createDataFrame([(None, [1.0] * 3, 1)], table.schema))
    found = exact_search.nearest(repeated, table.where("vec_id = 0"), 9).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1, 0), (2, 1, 0), (3, 2, 0), (4, 2, 0)]


def test_bounds_drop_candidates():
    rng = np.random.default_rng(2)
    vectors = np.floor(1000 * rng.normal(size=(6000, 64)) * np.exp(-np.arange(64) / 8)).astype(np.int64)
    compared = [0] * 4
    exact_search.search(np.arange(6000), vectors, np.arange(50), vectors[:50], 10, compared)
    assert 500 == compared[-1] < compared[0] < 0.1 * 50 * 6000


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [1e9, 1, 1e-3, 0, 0], [2, 2, 2], [7], [1, -1, 4, 0]])
def test_spectrum_of_known_matrices(values):
    turned = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = turned * np.array(values, float) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.spectrum(matrix)
    scale = max(map(abs, values))
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-14 * scale * 4)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-14)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-14 * scale * 4)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(700, 20)) @ rng.normal(size=(20, 20))
    vectors[:, 3] = 0.25
    table = fixed_point(vector_table(spark, vectors), 64, 1_000_000)
    found = whitening.whiten(table, 12).collect()
    x = np.floor(vectors * 64).astype(np.int64) + 1_000_000
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    values, basis = values[::-1][:12], basis[:, ::-1][:, :12]
    expected = (x - x.mean(axis=0)) @ basis / np.sqrt(values)
    assert len(found) == 700 * 12
    result = np.zeros((700, 12))
    for r in found:
        result[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 700 and r.identity_error < 1e-9
        assert abs(r.explained - values[r.component - 1] / np.cov(x.T, bias=True).trace()) < 1e-12
    assert np.allclose(np.abs(result), np.abs(expected), atol=1e-7)
    assert {r.deviation for r in found if r.vec_id == 4} == {int(((700 * x[4] - x.sum(axis=0)) ** 2).sum())}


def test_whitening_of_odd_inputs(spark):
    def count(vectors):
        return whitening.whiten(fixed_point(vector_table(spark, vectors, []), 64)).count()

    assert count([]) == 0 and count([[1.0, 2.0]]) == 0 and count([[1.0, 2.0]] * 3) == 0
    assert count([[1.0, 2.0], [1.0, 3.0]]) == 2  # only one component varies
    assert count([[1e300, 2.0], [-1e300, 3.0], [0.0, 4.0]]) in (3, 6)


def plain_trie(conversations):
    """conv_id -> list of (role, text): the nodes, found by listing every prefix."""
    below, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            below[tuple(turns[:depth])].add(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(list)
    for prefix in below:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def under(prefix):
        return [prefix] + [p for child in children[prefix] for p in under(child)]

    rows = []
    for prefix, members in below.items():
        nodes = under(prefix)
        saved = sum((len(below[p]) - 1) * len(p[-1][1].split()) for p in nodes if p)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[prefix]))).encode()).hexdigest()
        rows.append((min(members), len(prefix), min(below[prefix[:-1]]) if prefix else None, len(members), len(children[prefix]),
                     sum(not children[p] for p in nodes), saved, digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("range_turns, last_merge", [(400_000, 2000), (60, 20)])
def test_prefix_trie_equals_listing_prefixes(spark, monkeypatch, range_turns, last_merge):
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    monkeypatch.setattr(prefix_trie, "LAST_MERGE", last_merge)
    rng = Random(4)
    # made-up chat turns; few different ones, so that many openings are shared
    said = [("user", "a b"), ("user", "a"), ("assistant", "a b c"), ("", "usera"), ("user", "")]
    conversations = {(1 << 53) + 7 * k - 900: [said[min(rng.randrange(9), 4)] for _ in range(rng.randrange(6))] for k in range(400)}
    conversations |= {k: [("user", "hello there")] * 3 for k in range(-600, 900)}
    conversations |= {(1 << 62) + k: [said[rng.randrange(5)]] * rng.randrange(9) for k in range(50)}
    conversations[5000] = [("user", "on and on")] * 300
    rows = [(c, None if n == 0 else n, role or None, text or None, 1) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(table, ids)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(conversations)


def test_prefix_trie_of_few_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(empty).count() == 0
    one = prefix_trie.prefix_trie(empty, spark.createDataFrame([(3,), (None,)], "conv_id long")).collect()
    assert [tuple(r) for r in one] == [(3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())]
