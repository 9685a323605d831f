"""Whitening of vectors on their leading principal components.

The components are the leading eigenvectors of the covariance matrix, which is
never built: every step only needs its product with a narrow block of vectors,
and one distributed pass over the rows gives that product. A Chebyshev
polynomial of the covariance, applied to the block one degree a pass, damps the
part of the spectrum that is not wanted. Orthogonalising the block and solving
the small problem inside it then gives the components and, by their residuals,
a certificate of how exact they are. The cycle repeats until all are certified.

A pass returns one matrix per task. They are added up in a few tasks, so the
driver only sees those few, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.llm.text import quoted
from gasledger.session import stage

#: Tasks that add up the matrices of a pass.
ADDERS = 8
DEGREE = 8
#: Largest residual of a certified component, and smallest variance of one that
#: can be whitened, both as a share of the largest variance.
CERTIFIED = 1e-13
SMALLEST = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What was learnt from ``count`` vectors.

    ``origin`` is near the mean and ``drift`` the sum of what the vectors differ
    from it; ``axes`` has a column per component, by falling ``variances``.
    ``total`` is the variance over all dimensions, ``identity_error`` the largest
    entry by which the covariance of the whitened vectors differs from identity.
    """

    count: int
    origin: np.ndarray
    drift: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.origin) - self.drift / self.count

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.axes / np.sqrt(self.variances))

    def sums(self) -> list[int]:
        """Sum of each dimension, exact for vectors of whole numbers."""
        return [self.count * int(o) + int(d) for o, d in zip(self.origin, self.drift, strict=True)]


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is neither NULL nor empty and has no NULL or non-finite part."""
    finite = F.forall(quoted(vector_col), lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.filter(finite & (F.size(quoted(vector_col)) > 0))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _added(table: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of what ``part`` makes of a block of them."""
    def total(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = None
        for array in arrays:
            found = array if found is None else found + array
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()])], names=["sum"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(part(_matrix(b["vector"])) for b in batches if len(b))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(np.frombuffer(s.as_py()) for b in batches for s in b["sum"])

    sums = table.mapInArrow(each, "sum binary").repartition(ADDERS).mapInArrow(merged, "sum binary")
    return sum(np.frombuffer(row["sum"]) for row in sums.collect())


def _damped(product: Callable, block: np.ndarray, low: float, high: float, top: float
            ) -> np.ndarray:
    """The block under a Chebyshev polynomial that is small from ``low`` to
    ``high`` and grows above, scaled to stay near 1 at ``top``."""
    centre, half = (low + high) / 2, (high - low) / 2
    first = half / (top - centre)
    scale, before, now = first, block, (product(block) - centre * block) * (first / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (2 * following / half * (product(now) - centre * now)
                            - scale * following * before)
        scale = following
    return now


def _leading(product: Callable, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Axes and variances of the ``wanted`` largest components."""
    width = min(size, wanted + max(8, wanted // 2))
    block = np.linalg.qr(np.random.default_rng(13).normal(size=(size, width)))[0]
    low, last = np.inf, np.inf
    while True:
        image = product(block)
        variances, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        variances, turn = variances[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * variances, axis=0)
        worst, top = residuals[:wanted].max(), variances[0]
        # Once rounding is all that is left, a further cycle no longer helps.
        done = worst <= CERTIFIED * top or (worst <= 100 * CERTIFIED * top and worst > last / 2)
        if width == size or done:
            return block[:, :wanted], variances[:wanted]
        low, last = max(0.0, min(low, variances[-1] - residuals[-1])), worst
        high = max(variances[-1], low + 1e-6 * top)
        if high >= top * (1 - 1e-9):  # all variances are alike, as far as the block can tell
            low, high = 0.0, top * (1 - 1e-3)
        block = np.linalg.qr(_damped(product, block, low, high, top))[0]


def _fit(table: DataFrame, count: int, size: int, components: int) -> Whitening:
    """Learn from ``count`` vectors of ``size`` parts each."""
    origin = np.rint(_added(table, lambda rows: rows.sum(axis=0)) / count)

    def moments(rows: np.ndarray) -> np.ndarray:
        return np.stack([(rows - origin).sum(axis=0), ((rows - origin) ** 2).sum(axis=0)])

    drift, squares = _added(table, moments).reshape(2, size)
    none = np.empty((size, 0))
    model = Whitening(count, origin, drift, none, np.empty(0),
                      float((squares / count - (drift / count) ** 2).sum()))
    if not (squares * count > drift**2).any():
        return model

    def product(block: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = model.centred(rows)
            return centred.T @ (centred @ block)
        return _added(table, part).reshape(block.shape) / count

    axes, variances = _leading(product, size, min(size, components))
    varied = variances > SMALLEST * variances[0]
    model = Whitening(count, origin, drift, axes[:, varied], variances[varied], model.total)

    def outer(rows: np.ndarray) -> np.ndarray:
        white = model.apply(rows)
        return np.vstack([white.sum(axis=0), white.T @ white])

    found = _added(table, outer).reshape(-1, varied.sum()) / count
    covariance = found[1:] - np.outer(found[0], found[0])
    error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return Whitening(count, origin, drift, model.axes, model.variances, model.total, error)


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = 32
        ) -> dict[int, Whitening]:
    """Learn the whitening of all vectors; one for each vector length there is.

    Vectors that are NULL, empty or hold a NULL or non-finite part are left out.
    Components without variance are left out too, so equal vectors have none.
    """
    table = stage(usable(vectors, vector_col).select(
        quoted(vector_col).cast("array<double>").alias("vector")), "whitening")
    sizes = table.groupBy(F.size("vector").alias("size")).count().collect()
    return {row["size"]: _fit(table.filter(F.size("vector") == row["size"]), row["count"],
                              row["size"], components) for row in sizes}


def whitened(vector: Column, models: dict[int, Whitening]) -> Column:
    """The whitened vector, an array with a number per component.

    NULL for a vector that is NULL, holds a NULL or non-finite part or has a length
    that was not learnt."""
    @F.pandas_udf("array<double>")
    def white(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            lengths = np.array([-1 if v is None else len(v) for v in series])
            out: list = [None] * len(series)
            for size in set(lengths) & set(models):
                at = np.flatnonzero(lengths == size)
                found = models[size].apply(np.stack(series.iloc[at].to_list()).astype(float))
                for i, row in zip(at, found, strict=True):
                    out[i] = row.tolist() if np.isfinite(row).all() else None
            yield pd.Series(out, dtype=object)

    return white(vector.cast("array<double>"))
