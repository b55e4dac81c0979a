"""Whitening of embeddings: Chebyshev-filtered subspace iteration over distributed products.

The covariance matrix V of all vectors is never built.  A pass over the table
gives V times a narrow matrix: every task centres its rows, multiplies them
with the matrix and back, and the partial products are added up.

The leading eigenvectors follow from such passes.  A few of them bound the
lower end of the spectrum.  Then a Chebyshev polynomial in V, one pass for each
degree, damps everything below the wanted eigenvalues; QR makes the columns
orthonormal again and a Rayleigh-Ritz step turns them into approximate
eigenvectors.  This repeats until the residuals certify all wanted pairs.

The passes read the table again and again, so it is stored once in the shared
checkpoint folder first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.inputs import narrow, read
from tidings.llm.vectors import comparable, matrix, summed
from tidings.session import ensure_checkpoint_dir

COMPONENTS = 32
DEGREE = 10
FLOOR_STEPS = 8
# Residuals relative to the largest eigenvalue: what is aimed at, and what must be reached before rounding stops progress.
AIMED, CERTIFIED = 1e-14, 1e-11
MAX_ROUNDS = 200
# Directions with a smaller share of the variance than this are rounding noise.
NO_VARIANCE = 1e-13

Multiply = Callable[[np.ndarray], np.ndarray]


def spectrum_floor(multiply: Multiply, dim: int, steps: int = FLOOR_STEPS) -> float:
    """Estimated lower end of the spectrum: a few Lanczos steps, less their residual."""
    rng = np.random.default_rng(7)
    basis, images = np.zeros((dim, 0)), np.zeros((dim, 0))
    ahead = rng.standard_normal((dim, 1))
    for _ in range(min(steps, dim)):
        for _ in range(2):
            ahead = ahead - basis @ (basis.T @ ahead)
        size = np.linalg.norm(ahead)
        if size < 1e-12:
            break
        basis = np.hstack([basis, ahead / size])
        images = np.hstack([images, multiply(basis[:, -1:])])
        ahead = images[:, -1:] / max(np.linalg.norm(images[:, -1]), 1e-300)
    values, turn = np.linalg.eigh(basis.T @ images)
    return max(0.0, values[0] - np.linalg.norm(images @ turn[:, 0] - values[0] * (basis @ turn[:, 0])))


def damped(multiply: Multiply, q: np.ndarray, image: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial in V times ``q``: small between ``low`` and ``high``, 1 at ``top``.

    ``image`` is V times ``q``.  Scaling by the value at ``top`` keeps the recurrence from overflowing."""
    middle, half = (high + low) / 2, max((high - low) / 2, 1e-9 * top)
    scale = first = half / (top - middle)
    before, now = q, (image - middle * q) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * (following / half) * (multiply(now) - middle * now) - scale * following * before
        scale = following
    return now


def leading_eigenvectors(multiply: Multiply, dim: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of V, falling, and their unit eigenvectors as columns."""
    width = min(dim, wanted + max(4, wanted // 2))
    low = spectrum_floor(multiply, dim) if width < dim else 0.0
    q = np.linalg.qr(np.random.default_rng(11).standard_normal((dim, width)))[0]
    last = np.inf
    for _ in range(MAX_ROUNDS):
        image = multiply(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        residual = np.linalg.norm(image - q * values, axis=0)[:wanted].max() / max(values[0], 1e-300)
        if residual <= AIMED or (residual <= CERTIFIED and residual > last / 2):
            return values[:wanted], q[:, :wanted]
        last = residual
        # A smaller value than the supposed floor shows that the floor was too high.
        low = low if values[-1] > low else 0.0
        q = np.linalg.qr(damped(multiply, q, image, low, values[-1], values[0]))[0]
    raise RuntimeError(f"eigenvectors not certified: relative residual {residual:.1e} after {MAX_ROUNDS} rounds")


def whiten(df: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of ``df(vec_id, vector)`` on the leading principal components, scaled to unit variance.

    Vectors hold whole numbers (longs), as quantised embeddings do, so their
    sums are exact.  One row per vector and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (vectors fitted),
    ``deviation`` (sum over dimensions of ``(n * x - sum)^2``, exact; null where
    it exceeds a long), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the covariance of all
    ``whitened`` is from the identity, at most).

    Vectors that are null, empty, hold nulls or non-finite entries, or differ
    in length from most others are left out.  Repeated rows count as often as
    they occur.  Directions without variance give no component, so equal
    vectors, a single one or an empty table give no rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    kind = df.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = comparable(df.select("vec_id", F.col("vector").cast("array<long>").alias("vector")), "vector").checkpoint()
    totals = summed(rows, "vector", lambda x: np.vstack([x.sum(0), np.full(x.shape[1], len(x))]))
    if totals is None:
        return spark.createDataFrame([], schema)
    total, n = totals[0], int(totals[1, 0])
    # The mean, as a whole number and a rest, so that no digits are lost on large entries.
    whole, rest = total // n, total % n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest / n

    trace = float(summed(rows, "vector", lambda x: (centred(x) ** 2).sum(0, keepdims=True)).sum()) / n
    if trace == 0:
        return spark.createDataFrame([], schema)

    def multiply(q: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ q)

        return summed(rows, "vector", product) / n

    values, axes = leading_eigenvectors(multiply, len(total), min(components, len(total)))
    some = values > NO_VARIANCE * trace
    values, scaled = values[some], axes[:, some] / np.sqrt(values[some])

    def spread(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ scaled
        return np.vstack([y.T @ y, y.sum(0)])

    moments = summed(rows, "vector", spread) / n
    error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(values))).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = matrix(batch["vector"])
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(each)), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(len(each), n), "deviation": pa.array(deviations(x - whole, rest, n), pa.int64()).take(pa.array(each)),
                "whitened": (centred(x) @ scaled).ravel(), "explained": np.tile(values / trace, len(x)), "identity_error": np.full(len(each), error),
            })

    return rows.mapInArrow(coordinates, schema)


def deviations(x: np.ndarray, rest: np.ndarray, n: int) -> list[int | None]:
    """For each row the exact sum of ``(n * x - rest)^2``, or None if a long can't hold it."""
    largest = (n * float(np.abs(x).max(initial=0)) + n) ** 2 * x.shape[1]
    if largest < 2**62:
        return ((n * x - rest) ** 2).sum(1).tolist()
    exact = [sum((n * v - r) ** 2 for v, r in zip(row, rest.tolist(), strict=True)) for row in x.tolist()]
    return [v if v < 2**63 else None for v in exact]


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of the whole embedding table, its entries in steps of 1/64."""
    rows = narrow(read(spark, data_dir, "embeddings"), vec_id="vec_id", embedding="embedding")
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    return whiten(rows.select("vec_id", F.when(finite, steps).alias("vector")))
