"""Whitening of vectors: principal components with unit variance.

One pass over the vectors sums them, a second one their products.  Both sums are whole numbers and therefore exact,
whatever the order of additions, so that every run finds the same covariance.  The components come from spectral divide
and conquer: the polar factor U of the shifted covariance V - s*I is its sign, and (I + U) / 2 projects on
the components whose eigenvalue is above s.  The projector splits the space into two invariant
subspaces, and each is split again until it holds one component.  Polar factors come from the QR-based, dynamically weighted
Halley iteration (QDWH).  Only sums, one number per pair of dimensions, reach Spark's driver; the components are then
sent to every task, which projects its own vectors.

Defined results: components without variance can't be whitened and are left out, so equal vectors and a single vector give
no rows; repeated rows count as often as they occur; no vectors give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_staging.llm.common import stored

EPS = np.finfo(float).eps
EXACT = float(1 << 53)


# -- components on the driver -----------------------------------------------------------------
def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvectors with eigenvalues replaced by their signs."""
    size = len(matrix)
    x, least = matrix / np.linalg.norm(matrix), EPS / 2
    for _ in range(30):
        # weights that raise the least singular value as far as possible in this step
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        least = min(1.0, least * (a + b * square) / (1 + c * square))
        q, _r = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        after = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        after = (after + after.T) / 2
        change, x = np.linalg.norm(after - x), after
        if change < 10 * EPS * size and least > 1 - 10 * EPS:
            break
    return x


def _split(matrix: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces of a symmetric matrix, or None if its eigenvalues are all equal."""
    size = len(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / np.sqrt(size)
    if spread <= tolerance:
        return None
    start = np.random.default_rng(size).normal(size=(size, size))
    # The median halves the work. The mean lies between the eigenvalues; the others help where one is equal to it.
    for shift in (np.median(np.diag(matrix)), mean, *(mean + spread * step for step in np.linspace(-0.9, 0.9, 2 * size + 1))):
        sign = polar_factor(matrix - shift * np.eye(size))
        projector = (np.eye(size) + sign) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-12 * size:
            inside = np.linalg.qr(projector @ start[:, :above])[0]
            basis = np.linalg.qr(projector @ inside, mode="complete")[0]
            return basis[:, :above], basis[:, above:]
    return None


def spectrum(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors in columns."""
    tolerance = 4 * EPS * np.linalg.norm(matrix)
    waiting, found = [np.eye(len(matrix))], []
    while waiting:
        basis = waiting.pop()
        inner = basis.T @ matrix @ basis
        parts = _split((inner + inner.T) / 2, tolerance) if basis.shape[1] > 1 else None
        if parts:
            waiting += [basis @ part for part in parts]
        else:
            found.append(basis)
    vectors = np.linalg.qr(np.hstack(found))[0]
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))]
    return values[order], vectors * np.where(largest < 0, -1, 1)


# -- sums over all vectors --------------------------------------------------------------------
def _products(rows: np.ndarray) -> np.ndarray:
    """The exact sums of products of all pairs of columns of whole numbers."""
    exact = float(np.abs(rows).max()) ** 2 * len(rows) < EXACT
    rows = rows.astype(float if exact else object)
    total = rows.T @ rows
    return total.astype(np.int64).astype(object) if exact else total


def _summed(vectors: DataFrame, function, cells: int, kind: str) -> list:
    """The sums over all batches of the ``cells`` numbers that ``function`` gives for a batch, as Python numbers."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = function(np.stack(batch["vector"]))
                total = part if total is None else total + part
        if total is not None:
            values = [Decimal(int(v)) for v in total.ravel()] if kind != "double" else total.ravel()
            yield pd.DataFrame({"cell": np.arange(total.size), "value": values})

    summed = vectors.select("vector").mapInPandas(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    result = [0] * cells
    for row in summed.collect():
        result[row["cell"]] = int(row["value"]) if kind != "double" else row["value"]
    return result


def covariance(rows: int, sums: list[int], near: list[int], products: list[int]) -> np.ndarray:
    """The covariance, rounded once, from sums of products of vectors less ``near``, whole numbers close to their mean."""
    off = [s - rows * m for s, m in zip(sums, near)]
    size = len(sums)
    return np.array([[(rows * products[i * size + j] - off[i] * off[j]) / rows**2 for j in range(size)] for i in range(size)])


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector on the first ``components`` principal components, scaled to unit variance.

    ``vectors`` has vec_id and ``vector``, whole numbers of one length (see :func:`common.fixed_point`).  Returns vec_id, component
    (1 has the largest variance), n (vectors), deviation (squared distance of n * vector from the sum of all vectors, exact;
    null beyond a long), whitened, explained (the component's part of all variance) and identity_error (the
    largest difference between the covariance of all results and the identity).
    """
    held = stored(vectors.select("vec_id", "vector"), "whitening")
    shape = held.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("size")).first()
    n, size = shape["rows"], shape["size"] or 0
    sums = _summed(held, lambda x: x.sum(axis=0).astype(object), size, "decimal(38,0)")
    near = [(2 * s + n) // (2 * n) for s in sums] if n else []
    middle = np.array(near, np.int64)
    products = _summed(held, lambda x: _products(x - middle), size * size, "decimal(38,0)")
    values, basis = spectrum(covariance(n, sums, near, products)) if n and any(products) else (np.empty(0), np.empty((size, 0)))
    kept = int(np.sum(values[:components] > 4 * size * EPS * values[:1].sum()))
    explained, scaled = values[:kept] / (values.sum() or 1), basis[:, :kept] / np.sqrt(values[:kept])
    off = np.array([s - n * m for s, m in zip(sums, near)], object)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - middle) - (off / n).astype(float)) @ scaled

    first = np.array(_summed(held, lambda x: project(x).sum(axis=0), kept, "double")) / (n or 1)

    def spread(x: np.ndarray) -> np.ndarray:
        centred = project(x) - first
        return centred.T @ centred

    found = np.array(_summed(held, spread, kept * kept, "double")).reshape(kept, kept) / (n or 1)
    error = float(np.abs(found - np.eye(kept)).max()) if kept else 0.0

    @F.pandas_udf("deviation long, whitened array<double>")
    def results(column: pd.Series) -> pd.DataFrame:
        if not len(column):
            return pd.DataFrame({"deviation": [], "whitened": []})
        x = np.stack(column)
        apart = x - middle
        fits = (n * (float(np.abs(apart).max()) + 1)) ** 2 * size < float(1 << 62)
        apart = apart * n - off.astype(np.int64) if fits else apart.astype(object) * n - off
        squared = (apart * apart).sum(axis=1)
        longest = (1 << 63) - 1
        return pd.DataFrame({"deviation": pd.array([int(d) if d <= longest else None for d in squared], dtype="Int64"),
                             "whitened": list(project(x))})

    if not kept:
        held = held.limit(0)
    rows = held.select("vec_id", results("vector").alias("r")).select("vec_id", "r.deviation", F.posexplode("r.whitened").alias("at", "whitened"))
    parts = F.array(*[F.lit(float(part)) for part in explained]) if kept else F.array(F.lit(0.0))
    return rows.select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       parts[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
