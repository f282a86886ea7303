"""Embedding whitening from an exact covariance, counted bit by bit.

The covariance comes from integers.  Each dimension, shifted so that it starts
at 0, is split into bit planes, and a plane's bits of 64 vectors are packed in
one word.  The cross-product of two dimensions is then the sum over pairs of
planes of ``2**(i + j) * popcount(plane_i & plane_j)``: no rounding, whatever
the number of vectors.  The totals are centred as integers,
``n * sum(xy) - sum(x) * sum(y)``, and only then turned into floating point
for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.rows import written
from innsight.llm.vectors import as_binary, dimension, finite_vectors, from_binary, scaled_integers

SCALE = 64
COMPONENTS = 16
_RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Words of the bits of each column: row ``column * bits + bit``, with one bit for each row of ``values``."""
    planes = (values.T[:, None] >> np.arange(bits)[None, :, None] & 1).astype(np.uint8)
    packed = np.packbits(planes.reshape(-1, len(values)), axis=1)
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)


def add_cross_products(planes: np.ndarray, bits: int, totals: np.ndarray) -> None:
    """Add the popcounts of all pairs of planes to ``totals[i + j, x, y]``, for columns x <= y."""
    size = totals.shape[1]
    for x in range(size):
        for i in range(bits):
            common = np.bitwise_count(planes[x * bits:] & planes[x * bits + i]).sum(axis=1, dtype=np.int64)
            totals[i: i + bits, x, x:] += common.reshape(size - x, bits).T


def _ranges(fit: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Number of vectors, and each dimension's least and greatest value and sum."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = from_binary(batch.column("x"), np.int32).astype(np.int64)
            if len(x):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v) for v in (np.arange(size), np.full(size, len(x)), x.min(axis=0), x.max(axis=0), x.sum(axis=0))],
                    ["place", "n", "low", "high", "total"])

    found = fit.mapInArrow(measure, "place long, n long, low long, high long, total long").groupBy("place").agg(
        F.sum("n"), F.min("low"), F.max("high"), F.sum("total")).orderBy("place").collect()
    _, n, low, high, total = np.array(found, np.int64).T
    return int(n[0]), low, high, total


def _centred(fit: DataFrame, n: int, low: np.ndarray, high: np.ndarray, total: np.ndarray) -> np.ndarray:
    """n**2 times the covariance, exact but for the final rounding of each entry."""
    size, bits = len(low), max(1, int((high - low).max()).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2 * bits - 1, size, size), np.int64)
        for batch in batches:
            add_cross_products(bit_planes(from_binary(batch.column("x"), np.int32) - low, bits), bits, totals)
        for power, counts in enumerate(totals):
            place = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(place), power)), pa.array(place), pa.array(counts.ravel()[place])], ["power", "place", "total"])

    # as many rows as pairs of dimensions and powers, however many vectors there are
    counted = fit.mapInArrow(count, "power long, place long, total long").groupBy("power", "place").agg(F.sum("total")).collect()
    products = np.zeros(size * size, object)
    for power, place, value in counted:
        products[place] += value << power
    products = products.reshape(size, size)
    shifted = np.array([int(t) - n * int(m) for t, m in zip(total, low, strict=True)], object)
    upper = np.triu(n * products - np.outer(shifted, shifted)).astype(np.float64)
    return upper + np.triu(upper, 1).T


def _projected(away: np.ndarray, n: int, axes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Components of the vectors whose ``n`` times centred entries are ``away``, scaled to variance 1."""
    return away / float(n) @ (axes / np.sqrt(values))


def _identity_error(fit: DataFrame, n: int, total: np.ndarray, axes: np.ndarray, values: np.ndarray) -> float:
    """Largest difference between the covariance of the whitened distinct vectors and the identity."""
    size = len(values)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            white = _projected(n * from_binary(batch.column("x"), np.int32).astype(np.int64) - total, n, axes, values)
            products += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(products.ravel())], ["place", "total"])

    found = np.zeros(size * size)
    for place, value in fit.mapInArrow(multiply, "place long, total double").groupBy("place").agg(F.sum("total")).collect():
        found[place] = value
    return float(np.abs(found.reshape(size, size) / n - np.eye(size)).max(initial=0))


def whiten(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, scale: int = SCALE
) -> DataFrame:
    """One row per vector and component, by falling variance: ``key``, component (from 1) and

    * n: the number of distinct vectors, on which means and covariance rest;
    * deviation: sum over dimensions of (n * x - sum(x))**2, exact, with x = floor(scale * entry);
    * whitened: the centred vector along the component, with variance 1 over the distinct vectors;
    * explained: the component's share of the total variance;
    * identity_error: the largest difference between the covariance of all whitened components and the identity.

    Null vectors and those with null, NaN or infinite entries have no rows;
    repeated rows and keys get rows each but count once in the fit.  A
    component without variance has a null ``whitened``, and ``explained`` is
    null if nothing varies.  Vectors of fewer dimensions have fewer components,
    empty vectors and empty tables none.  Other columns are ignored.  Vectors
    of different lengths raise ValueError.
    """
    found = finite_vectors(vectors, key, vector)
    size = dimension(found)
    kind = found.schema["key"].dataType.simpleString()
    schema = f"`{key}` {kind}, {_RESULT}"
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)

    def round_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([as_binary(scaled_integers(batch.column(0), scale).astype(np.int32))], ["x"])

    fit = written(found.select("vector").mapInArrow(round_down, "x binary").distinct(), "whitening")
    n, low, high, total = _ranges(fit, size)
    covariance = _centred(fit, n, low, high, total) / float(n) ** 2
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    varying = values > trace * size * np.finfo(float).eps
    error = _identity_error(fit, n, total, axes[:, varying], values[varying])
    explained = np.where(varying, values, 0) / trace if trace else None

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = n * scaled_integers(batch.column("vector"), scale) - total
            white = np.full((len(away), len(values)), np.nan)
            white[:, varying] = _projected(away, n, axes[:, varying], values[varying])
            rows = np.repeat(np.arange(len(away)), len(values))
            times = len(away)
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), times)),
                pa.array(np.full(len(rows), n)),
                pa.array((away.astype(object) ** 2).sum(axis=1), pa.decimal128(38, 0)).take(pa.array(rows)),
                pa.array(white.ravel(), from_pandas=True),
                pa.nulls(len(rows), pa.float64()) if explained is None else pa.array(np.tile(explained, times)),
                pa.array(np.full(len(rows), error)),
            ], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return found.mapInArrow(project, schema)
