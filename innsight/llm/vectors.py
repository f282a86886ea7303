"""Numeric vectors of a table, as integer matrices inside Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(df: DataFrame, key: str, vector: str, *others: str) -> DataFrame:
    """``key``, ``vector`` and ``others`` as columns key, vector, 0, 1, ...; only vectors without null or infinite entries.

    A null vector is left out too, an empty one stays.  NaN counts as infinite.
    """
    odd = F.exists("vector", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    columns = [F.col(x).alias(str(i)) for i, x in enumerate(others)]
    return df.select(F.col(key).alias("key"), F.col(vector).alias("vector"), *columns).where(~odd)


def dimension(vectors: DataFrame) -> int | None:
    """Length of all vectors; None without any.  Raises ValueError where lengths differ."""
    low, high = vectors.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if low != high:
        raise ValueError(f"vectors have {low} to {high} entries; they must all have the same number")
    return low


def scaled_integers(vectors: pa.Array, scale: int, bits: int = 31) -> np.ndarray:
    """floor(scale * x) of every entry, one row per vector."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = np.floor(entries * scale)
    if len(values) and np.abs(values).max() >= 2.0 ** bits:
        raise ValueError(f"an entry times {scale} has more than {bits} bits")
    return values.astype(np.int64).reshape(len(vectors), -1) if len(values) else np.zeros((len(vectors), 0), np.int64)


def as_binary(matrix: np.ndarray) -> pa.Array:
    """Each row's bytes."""
    size = matrix.dtype.itemsize * matrix.shape[1]
    offsets = np.arange(len(matrix) + 1, dtype=np.int64) * size
    data = pa.py_buffer(np.ascontiguousarray(matrix).tobytes())
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), [None, pa.py_buffer(offsets.tobytes()), data]).cast(pa.binary())


def from_binary(column: pa.Array, kind: type) -> np.ndarray:
    """The matrix whose rows :func:`as_binary` wrote."""
    values = np.frombuffer(b"".join(column.to_pylist()), kind)
    return values.reshape(len(column), -1) if len(values) else np.zeros((len(column), 0), kind)
