"""Secret scans: patterns for known forms, and a character network for the rest.

The patterns find assignments, access keys and long hex strings.  Every other long token is a
candidate: a small convolutional network in numpy reads it with the characters around it and
judges whether it is a secret.  One longer than the network's input is read in overlapping parts, and its highest
score counts, so a key at the end of a path is seen.  The network is trained on labelled findings: those of the patterns and made-up keys
in publicly documented formats, planted in the documents' own sentences, are secrets; the documents' other long tokens are not, unless they
have such a format.  Its threshold is the highest that keeps the wanted recall on findings held out from training, on calibrated scores.

Defined results: a null or empty text has no findings; without labelled findings of both kinds there is no
network, and only the patterns count; positions are code points; repeated rows are scanned one by one.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_staging.llm.common import map_slices

Span = tuple[int, int, str]
KINDS = ("assign", "access", "hex", "network")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

ALPHANUMERIC = string.ascii_letters + string.digits
#: Formats of keys as their issuers document them: prefix, characters and length of the rest.
KEY_FORMATS = (
    ("ghp_", ALPHANUMERIC, 36), ("gho_", ALPHANUMERIC, 36), ("glpat-", ALPHANUMERIC + "_-", 20), ("npm_", ALPHANUMERIC, 36),
    ("xoxb-", string.digits + "-" + ALPHANUMERIC, 50), ("sk_live_", ALPHANUMERIC, 24), ("rk_live_", ALPHANUMERIC, 24),
    ("AIza", ALPHANUMERIC + "_-", 35), ("hf_", string.ascii_letters, 34), ("eyJ", ALPHANUMERIC + "_-", 80), ("", ALPHANUMERIC + "+/", 40),
    ("", ALPHANUMERIC, 32), ("", string.ascii_uppercase + "234567", 32),
)
KNOWN_KEY = re.compile("|".join(prefix for prefix, *_ in KEY_FORMATS if prefix))

#: Characters read before a candidate, of it, after it, and in all.
BEFORE, INSIDE, AFTER, WIDTH = 24, 48, 8, 80
#: Characters of each part of a longer candidate, few enough to lie within a key, and from one part to the next.
PART, STEP = 24, 8
#: Character classes: each printable ASCII character, and one for all others.
CLASSES = 96
FILTERS, REACH = 24, 5
#: Documents whose findings are labelled for training, and findings used at most.
TRAINING_DOCUMENTS, TRAINING_FINDINGS = 20_000, 4_000
RECALL = 0.98


def pattern_spans(text: str) -> list[Span]:
    """Findings of the patterns: start, end and kind."""
    spans, lower = [], text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return spans


def scan(text: str | None) -> tuple[list[Span], list[tuple[int, int]]]:
    """Pattern findings in order, and the long tokens outside them."""
    text = text or ""
    spans, tokens = pattern_spans(text), [m.span() for m in TOKEN.finditer(text)]
    for start, end in tokens:  # a long hex string always lies in a long token
        if end - start >= 32:
            spans += [(*m.span(), "hex") for m in HEX.finditer(text, start, end)]
    spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return spans, _outside(tokens, spans)


def _outside(tokens: list[tuple[int, int]], spans: list[Span]) -> list[tuple[int, int]]:
    """The tokens that no span overlaps; both are in order of their starts, so one pass over each is enough."""
    free, reached, k = [], 0, 0
    for start, end in tokens:
        while k < len(spans) and spans[k][0] < end:
            reached = max(reached, spans[k][1])
            k += 1
        if reached <= start:
            free.append((start, end))
    return free


def window(text: str, start: int, end: int, skipped: int = 0, length: int = INSIDE) -> str:
    """The characters the network reads: some before, ``length`` of the candidate after those skipped, and what follows."""
    before = text[max(0, start - BEFORE) : start].rjust(BEFORE)
    inside = text[start + skipped : min(end, start + skipped + length)]
    return before + inside.ljust(INSIDE) + text[end : end + AFTER].ljust(AFTER)


def windows_over(text: str, start: int, end: int) -> list[str]:
    """Windows that together hold the whole candidate: its beginning and, if it is longer, overlapping parts."""
    first, last = window(text, start, end), end - start - PART
    if end - start <= INSIDE:
        return [first]
    return [first, *(window(text, start, end, skipped, PART) for skipped in (*range(0, last, STEP), last))]


def codes(windows: list[str]) -> np.ndarray:
    """Class numbers; the candidate's characters have their own, so that a key beside it does not pass for it."""
    points = np.array([list(map(ord, w)) for w in windows], np.int64).reshape(-1, WIDTH) - 32
    classes = np.where((points >= 0) & (points < CLASSES - 1), points, CLASSES - 1)
    classes[:, BEFORE : BEFORE + INSIDE] += CLASSES
    return classes


@dataclass
class Network:
    """Embedding-free convolution over character classes, maximum over places, logistic output."""

    kernel: np.ndarray  # reach, classes around and in the candidate, filters
    bias: np.ndarray
    weight: np.ndarray
    offset: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def features(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = WIDTH - REACH + 1
        sums = self.bias + sum(self.kernel[k][x[:, k : k + places]] for k in range(REACH))
        where = sums.argmax(axis=1)
        return np.maximum(np.take_along_axis(sums, where[:, None], 1)[:, 0], 0), where

    def raw(self, windows: list[str]) -> np.ndarray:
        parts = [self.features(codes(windows[k : k + 256]))[0] @ self.weight + self.offset for k in range(0, len(windows), 256)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def scores(self, windows: list[str]) -> np.ndarray:
        """Calibrated probability that each window's candidate is a secret."""
        return _sigmoid(self.scale * self.raw(windows) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def held_out(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the fifth of ``count`` findings that sets the threshold, and of those that train the network."""
    order = np.random.default_rng(3).permutation(count)
    return order[: count // 5], order[count // 5 :]


def train(windows: list[str], labels: list[int], recall: float = RECALL, rounds: int = 20) -> Network | None:
    """Fit the network on four fifths of the findings; calibrate and set the threshold on the rest."""
    y = np.array(labels, float)
    if min(y.sum(), len(y) - y.sum()) < 10:
        return None
    rng = np.random.default_rng(4)
    held, fit = held_out(len(y))
    if len(set(y[held])) < 2:
        return None
    x = codes(windows)
    net = Network(rng.normal(0, 0.1, (REACH, 2 * CLASSES, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, FILTERS), 0.0)
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for step in range(rounds):
        rate = 0.5 / (1 + 0.2 * step)
        for batch in np.array_split(rng.permutation(fit), max(1, len(fit) // 32)):
            seen = x[batch].copy()
            seen[rng.random(len(batch)) < 0.3, :BEFORE] = 0  # the candidate itself has to tell, too
            top, where = net.features(seen)
            error = (_sigmoid(top @ net.weight + net.offset) - y[batch]) * balance[batch] / len(batch)
            back = error[:, None] * net.weight * (top > 0)
            net.weight -= rate * (error @ top)
            net.offset -= rate * error.sum()
            net.bias -= rate * back.sum(axis=0)
            for k in range(REACH):
                at = np.take_along_axis(seen, where + k, 1)
                np.subtract.at(net.kernel[k], (at, np.arange(FILTERS)), rate * back)
    raw, truth = net.raw([windows[k] for k in held]), y[held]
    for _ in range(300):  # logistic calibration on the held-out findings
        error = _sigmoid(net.scale * raw + net.shift) - truth
        net.scale -= 0.1 * (error * raw).mean()
        net.shift -= 0.1 * error.mean()
    secret = np.sort(_sigmoid(net.scale * raw + net.shift)[truth == 1])
    # half of the misses allowed, so that findings never seen keep the recall as well
    net.threshold = float(secret[int((1 - recall) / 2 * len(secret))])
    return net


def made_up_key(draw: Random) -> str:
    """A key of one of the documented formats."""
    prefix, characters, length = draw.choice(KEY_FORMATS)
    return prefix + "".join(draw.choices(characters, k=length))


def planted_window(text: str, draw: Random) -> str:
    """A window on a made-up key that stands in place of some word of ``text``."""
    at = draw.randrange(len(text))
    start, end = text.rfind(" ", 0, at) + 1, text.find(" ", at)
    before, key = text[max(0, start - BEFORE) : start], made_up_key(draw)
    near = before + key + (text[end : end + AFTER] if end >= 0 else "")
    return draw.choice(windows_over(near, len(before), len(before) + len(key)))


def labelled_findings(docs: DataFrame, documents: int = TRAINING_DOCUMENTS, findings: int = TRAINING_FINDINGS) -> pd.DataFrame:
    """Windows with labels from at most ``documents`` documents, one of them on a planted key per document."""
    share = min(1.0, documents / max(docs.count(), 1))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20)) < int(share * (1 << 20))).select("text")

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text or ""
                spans, others = scan(text)
                draw = Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
                for start, end, kind in spans:
                    if kind == "assign":  # the network judges the value, not the name before it
                        start = ASSIGN.match(text, start).start(2)
                    rows.append((window(text, start, end), 1))
                for start, end in others:
                    if not KNOWN_KEY.match(text, start):
                        rows.append((draw.choice(windows_over(text, start, end)), 0))
                        before, token = made_up_key(draw) + " ", text[start:end]  # no secret beside one either
                        rows.append((window(f"{before}{token} {made_up_key(draw)}", len(before), len(before) + len(token)), 0))
                if text:
                    rows.append((planted_window(text, draw), 1))
            if rows:
                yield pd.DataFrame(rows, columns=["window", "label"])

    found = drawn.mapInPandas(label, "window string, label int").dropDuplicates()
    each = [found.where(F.col("label") == k).orderBy(F.xxhash64("window"), "window").limit(findings // 2) for k in (0, 1)]
    return each[0].unionByName(each[1]).toPandas()


def find_secrets(text: str | None, network: Network | None) -> list[Span]:
    """All findings in one text, in order."""
    spans, tokens = scan(text)
    if network and tokens:
        parts = [windows_over(text, *token) for token in tokens]
        firsts = np.cumsum([0, *map(len, parts[:-1])])
        scores = np.maximum.reduceat(network.scores([w for part in parts for w in part]), firsts)
        spans += [(*token, "network") for token, score in zip(tokens, scores) if score >= network.threshold]
        spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return spans


def fit_network(docs: DataFrame) -> Network | None:
    """A network trained on findings labelled in ``docs``."""
    findings = labelled_findings(docs)
    return train(findings["window"].tolist(), findings["label"].tolist())


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def secret_scan(docs: DataFrame) -> DataFrame:
    """Per document: findings of each pattern, a digest of them, and all findings as kind:start:end."""
    network = fit_network(docs)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            spans = find_secrets(text, network)
            base = [s for s in spans if s[2] != "network"]
            counts = [sum(s[2] == kind for s in base) for kind in KINDS[:3]]
            out.append((doc_id, *counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
        return pd.DataFrame(out, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_slices(docs.select("doc_id", "text"), search, schema)


def redacted(text: str | None, spans: list[Span], mark: str = "[secret]") -> str | None:
    """The text with each run of overlapping findings replaced by ``mark``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:] if spans else text


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with secrets in ``text`` replaced; all columns stay."""
    network = fit_network(docs)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redacted(t, find_secrets(t, network)) for t in texts])

    return docs.withColumn("text", clean("text"))
