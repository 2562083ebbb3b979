"""Whiten embeddings: turn them so that their main directions are uncorrelated and of variance 1.

The method is shifted CholeskyQR. One distributed pass gives the Gram matrix of the centred rows.
Its Cholesky factor, a small triangular matrix, makes the rows nearly orthogonal through a
triangular solve, and further passes repeat this on the result. The product of the factors is the R
of the rows' QR decomposition, and its singular values and vectors are those of all rows. The first
pass adds a small shift to the diagonal, so that nearly dependent dimensions don't stop it.

Only sums the size of the dimensions reach the driver. Vectors are fitted as whole steps of 1/256, each
different one once, so a vector that many rows share weighs no more than any other.

Nulls and odd rows: vectors that are null, empty, or hold null or non-finite numbers are left out, and
so are those of another length than most. Directions without variance give no component: a table
with fewer than two different vectors gives an empty result, and so does an empty one. Repeated rows are
kept. Other columns are ignored. ``deviation`` is null where it is too large for a long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read, save

COMPONENTS = 4
STEPS = 256
PASSES = 3
# Variance below this share of the largest is rounding, not a direction of the data.
LEAST_VARIANCE = 1e-12
LARGEST = 2.0**63
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def rows_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def stepped(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``: usable vectors in whole steps of 1/``STEPS``, rounded down."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    good = embeddings.where(finite & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), "embedding")
    length = good.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    return good.where(F.size("embedding") == F.lit(length)).select("vec_id", x.alias("x"))


def gram(rows: DataFrame, shape: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of the products of each two numbers that ``shape`` makes of a row."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                part = shape(rows_of(batch["x"]).astype(np.float64))
                total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "value"])

    sums = rows.select("x").mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = np.zeros(size * size)
    for row in sums.collect():
        found[row.place] = row.value
    return found.reshape(size, size)


def upper_factor(matrix: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with RᵀR = ``matrix``, whose diagonal is raised by ``shift`` or as little more as it takes."""
    least = np.finfo(float).eps * len(matrix) * np.trace(matrix)
    while True:
        try:
            return np.linalg.cholesky(matrix + shift * np.eye(len(matrix))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def triangular_factor(rows: DataFrame, centre: np.ndarray, n: int) -> np.ndarray:
    """R of the centred rows' QR decomposition, composed over ``PASSES`` passes."""
    size, whole = len(centre), np.eye(len(centre))
    for number in range(PASSES):
        products = gram(rows, lambda x, r=whole: np.linalg.solve(r.T, (x - centre).T).T, size)
        if not products.any():
            return np.zeros((size, size))
        norm = np.linalg.norm(products, 2)
        shift = 0 if number else 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * norm
        whole = upper_factor(products, shift) @ whole
    return whole


@dataclass
class Whitening:
    n: int  # different vectors
    sums: list[int]  # of each dimension
    directions: np.ndarray  # one column per component, already divided by its standard deviation
    explained: np.ndarray  # share of the variance
    identity_error: float


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the different vectors in ``rows`` (column ``x``); None if they don't differ."""
    distinct = save(rows.select("x").distinct(), "vectors")
    sums = distinct.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.count("value").alias("n"), F.sum("value").alias("total"))
    found = sorted(sums.collect())
    if not found:
        return None
    n, totals = found[0].n, [int(row.total) for row in found]
    centre = np.array([total / n for total in totals])
    values, turned = np.linalg.svd(triangular_factor(distinct, centre, n))[1:]
    variance = values**2 / n
    kept = min(components, int((variance > LEAST_VARIANCE * variance[0]).sum()))
    if not kept:
        return None
    directions = turned[:kept].T / np.sqrt(variance[:kept])
    spread = gram(distinct, lambda x: (x - centre) @ directions, kept) / n
    return Whitening(n, totals, directions, variance[:kept] / variance.sum(), float(np.abs(spread - np.eye(kept)).max()))


def deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Exact sum over the dimensions of (n x - sum)² for each row; null where it doesn't fit a long."""
    rough = np.square(x * float(n) - np.array(sums, float)).sum(axis=1)
    if len(rough) and max(rough.max(), np.abs(x).max() * float(n)) >= LARGEST / 4:
        exact = [sum((n * int(c) - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in x]
        return pa.array([value if value < LARGEST else None for value in exact], pa.int64())
    return pa.array(np.square(x * n - np.array(sums)).sum(axis=1))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable row's place along each of the first ``components`` directions (columns of ``WHITENED``)."""
    rows = stepped(embeddings)
    fitted = fit(rows, components)
    if fitted is None:
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    centre = np.array([total / fitted.n for total in fitted.sums])

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, kept = rows_of(batch["x"]), len(fitted.explained)
            each = pa.array(np.repeat(np.arange(len(x)), kept))
            columns = [
                batch["vec_id"].take(each),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), fitted.n)),
                deviations(x, fitted.n, fitted.sums).take(each),
                pa.array(((x - centre) @ fitted.directions).ravel()),
                pa.array(np.tile(fitted.explained, len(x))),
                pa.array(np.full(len(each), fitted.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in WHITENED.split(", ")])

    return rows.mapInArrow(turn, WHITENED)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The four strongest uncorrelated components of every embedding."""
    return whiten(read(spark, base, "embeddings"))
