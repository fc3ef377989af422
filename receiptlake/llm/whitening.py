"""Whitening of embeddings by spectral divide and conquer.

Spark sums up the means and the covariance of all different vectors; only a
square matrix of the vectors' dimension reaches the driver.  There its
eigenvectors are found without an eigenvalue solver: the orthogonal polar
factor of the covariance less a shift is the sign of every eigenvalue's
difference from the shift, and so gives the projector onto the eigenvectors
above it.  The space is split there, and both parts in turn, until only single
directions are left.  The polar factor comes from dynamically weighted Halley
steps computed by QR decompositions, of which about six are enough.  The
components are then broadcast to whiten every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlake.llm.storage import stored

#: Vectors are rounded down to this part of one, and moved so that they are positive.
STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 16

_EPS = np.finfo(float).eps


def polar(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric, regular ``matrix``."""
    x, unit = matrix / np.linalg.norm(matrix), np.eye(len(matrix))
    low = _EPS  # no singular value is smaller; once this bound is 1, all of them are
    while low < 1 - 4 * _EPS:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, unit]))[0]
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[: len(x)] @ q[len(x) :].T
        x = (x + x.T) / 2
        low = low * (a + b * square) / (1 + c * square)
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the eigenvectors above and below some shift; none if all eigenvalues are equal."""
    diagonal, unit = np.diag(matrix), np.eye(len(matrix))
    spread = np.linalg.norm(matrix - unit * diagonal.mean())
    if spread <= 4 * _EPS * len(matrix) * np.linalg.norm(matrix):
        return None
    # The mean lies strictly between the outer eigenvalues; the median mostly splits more evenly.
    # A shift that meets an eigenvalue gives no projector, so others close by are tried.
    for nudge in (0, 1e-3, -1e-3, 1e-2, -1e-2):
        for shift in (np.median(diagonal), diagonal.mean()):
            projector = (polar(matrix - unit * (shift + nudge * spread / len(matrix))) + unit) / 2
            rank = round(float(np.trace(projector)))
            if 0 < rank < len(matrix) and np.linalg.norm(projector @ projector - projector) < 1e-10 * len(matrix):
                basis = _range(projector, rank)
                return basis[:, :rank], basis[:, rank:]
    return None


def _range(projector: np.ndarray, rank: int) -> np.ndarray:
    """An orthonormal basis whose first ``rank`` vectors span the range of ``projector``."""
    start = np.random.default_rng(rank).standard_normal((len(projector), rank))
    first = np.linalg.qr(projector @ start)[0]
    first = np.linalg.qr(projector @ first)[0]
    rest = np.random.default_rng(rank + 1).standard_normal((len(projector), len(projector) - rank))
    for _ in range(2):
        rest = np.linalg.qr(rest - first @ (first.T @ rest))[0]
    return np.hstack([first, rest])


def components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric ``matrix``."""
    pending, vectors = [np.eye(len(matrix))], []
    while pending:
        basis = pending.pop()
        inner = basis.T @ matrix @ basis
        parts = _split((inner + inner.T) / 2) if basis.shape[1] > 1 else None
        if parts:
            pending += [basis @ part for part in parts]
        else:
            vectors.append(basis)
    found = np.linalg.qr(np.hstack(vectors))[0]
    values = np.einsum("ij,ij->j", found, matrix @ found)
    order = np.argsort(-values, kind="stable")
    return values[order], found[:, order]


def scaled(embedding: str = "embedding") -> Column:
    """An embedding as whole numbers."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of the vectors without null, non-finite or enormous entries that are as long as most."""
    fits = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float(1 << 40)))
    rows = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & fits)
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("embedding") == (lengths["length"] if lengths else 0)).select("vec_id", scaled().alias("x"))


def _summed(distinct: DataFrame, kind: str, matrix_of) -> np.ndarray | None:
    """The sum of ``matrix_of(vectors)`` over all batches of ``distinct`` (x).

    Every task adds up its own batches and sends one row per row of the matrix;
    these are added up row by row, again in tasks.
    """

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + matrix_of(np.vstack(batch["x"].to_numpy()))
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"row": range(len(total)), "sums": [r.tobytes() for r in total]})

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in batch.itertuples(index=False):
                totals[row] = totals.get(row, 0) + np.frombuffer(sums, kind)
        yield pd.DataFrame({"row": list(totals), "sums": [t.tobytes() for t in totals.values()]})

    schema = "row int, sums binary"
    rows = distinct.mapInPandas(part, schema).repartition("row").mapInPandas(whole, schema).collect()
    return np.array([np.frombuffer(r["sums"], kind) for r in sorted(rows)]) if rows else None


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Every one of ``vectors`` (vec_id, embedding) along the ``most`` strongest components, scaled to unit variance.

    Returns a row per vector and component: vec_id, component (from 1), n (the
    different vectors fitted on), deviation (the vector's squared distance from
    their mean, times n squared, exact; null beyond 64 bits), whitened (null
    where a component has no variance), explained (the component's share of
    all variance) and identity_error (how far the fitted vectors' covariance is
    from the identity after whitening).  Equal vectors are fitted once.  Vectors that are null
    or empty, hold null, non-finite or enormous (2**40) entries, or are not as
    long as most, take no part; repeated rows each get their rows.
    """
    rows = _usable(vectors)
    distinct = stored(rows.select("x").distinct())
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    # The number of vectors stands behind their sums.
    sums = _summed(distinct, "<i8", lambda x: np.append(x.sum(0), len(x)).astype("<i8")[None])
    if sums is None:
        return vectors.sparkSession.createDataFrame([], schema)
    total, n = sums[0, :-1], int(sums[0, -1])
    mean = total / n

    def scatter(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    values, directions = components(_summed(distinct, "<f8", scatter) / n)
    trace = float(values.sum())
    values, directions = values[:most], directions[:, :most]
    varied = values > len(mean) * _EPS * trace
    scale = directions[:, varied] / np.sqrt(values[varied])
    error = 0.0
    if varied.any():
        white = _summed(distinct, "<f8", lambda x: ((x - mean) @ scale).T @ ((x - mean) @ scale)) / n
        error = float(np.abs(white - np.eye(len(white))).max())
    explained = np.maximum(values, 0) / trace if trace > 0 else np.zeros(len(values))

    def transform(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(explained)
        for batch in batches:
            if not len(batch):
                continue
            x = np.vstack(batch["x"].to_numpy())
            white = np.full((len(x), k), np.nan)
            white[:, varied] = (x - mean) @ scale
            apart = n * x - total
            if np.abs(apart).max().astype(float) ** 2 * len(mean) < 2.0**62:
                deviation = pd.array((apart * apart).sum(1), "Int64")
            else:
                exact = [sum(a * a for a in row) for row in apart.tolist()]
                deviation = pd.array([e if e < 1 << 63 else None for e in exact], "Int64")
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].repeat(k), "component": np.tile(np.arange(1, k + 1), len(x)), "n": n,
                "deviation": deviation.repeat(k), "whitened": white.ravel(), "explained": np.tile(explained, len(x)), "identity_error": error,
            })

    return rows.mapInPandas(transform, schema).withColumn("whitened", F.nanvl("whitened", F.lit(None).cast("double")))
