"""Vector compression: each vector becomes one codebook index per part, found by ball k-means.

A vector is cut into equal parts, and each part position has a codebook of a
few dozen entries.  k-means fits the codebooks to all vectors.  Its assignment
step treats the parts that an entry held before as a ball around the entry:

* the ball's radius tells which other entries are its neighbours, as an entry
  further away than twice the radius can't be nearest to any part in it;
* parts within half the distance to the closest neighbour form the stable
  core and stay without any comparison;
* the rest lies in rings, bounded by half the distances to the neighbours in
  order, and a part in ring i is compared with the first i neighbours only.

All arithmetic is on integers, so the bounds are exact and ties always go to
the lower index.  A task takes the radius over the parts of a batch, which can
only make it smaller.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.rows import written
from innsight.llm.vectors import as_binary, dimension, finite_vectors, from_binary, scaled_integers

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
BITS = 26  # of an entry; squared distances of long parts then still fit 64 bits
PAIR_BYTES = 32 << 20


@dataclass
class VectorCodes:
    """``rows`` has key, label, code (one byte for each part) and error; ``codebooks`` the entries by part and index."""

    rows: DataFrame
    codebooks: np.ndarray
    scale: int


def reach_of(own: np.ndarray, ball: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """How many entries, nearest to its ball's first, each part must be compared with (1: its own alone).

    ``own`` has squared distances to the ball's entry, ``gaps`` those between entries, in order for each.
    """
    reach = np.ones(len(own), np.int64)
    members = np.argsort(ball, kind="stable")
    ends = np.searchsorted(ball[members], np.arange(len(gaps) + 1))
    for k in np.flatnonzero(np.diff(ends)):
        inside = members[ends[k]: ends[k + 1]]
        neighbours = gaps[k][: np.searchsorted(gaps[k], 4 * own[inside].max(), side="right")]
        reach[inside] = np.searchsorted(neighbours, 4 * own[inside], side="right")
    return reach


def nearest(points: np.ndarray, entries: np.ndarray, ball: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry of each part, given the entry whose ball holds it."""
    gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    order = np.argsort(gaps, axis=1, kind="stable")
    own = ((points - entries[ball]) ** 2).sum(axis=1)
    reach = reach_of(own, ball, np.take_along_axis(gaps, order, axis=1))
    found, distance = ball.copy(), own
    moving = np.flatnonzero(reach > 1)
    step = max(1, PAIR_BYTES // (8 * len(entries) * max(1, points.shape[1])))
    for at in range(0, len(moving), step):
        rows = moving[at: at + step]
        first = np.cumsum(reach[rows]) - reach[rows]
        row = np.repeat(rows, reach[rows])
        other = order[ball[row], np.arange(len(row)) - np.repeat(first, reach[rows])]
        far = ((points[row] - entries[other]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(far, first)
        distance[rows] = least
        found[rows] = np.minimum.reduceat(np.where(far == np.repeat(least, reach[rows]), other, len(entries)), first)
    return found, distance


def _assigned(table: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``table`` (key, label, parts, code, error) with the codes and errors under other codebooks."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = from_binary(batch.column("parts"), np.int32).astype(np.int64)
            points = points.reshape(len(points), len(codebooks), -1)
            code = from_binary(batch.column("code"), np.uint8).astype(np.int64)
            error = np.zeros(len(points), np.int64)
            for part, entries in enumerate(codebooks):
                code[:, part], distance = nearest(points[:, part], entries, code[:, part])
                error += distance
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), batch.column("parts"), as_binary(code.astype(np.uint8)), pa.array(error)],
                ["key", "label", "parts", "code", "error"])

    return table.mapInArrow(assign, table.schema)


def _refitted(table: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; an entry without parts stays."""
    parts, size, width = codebooks.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            points = from_binary(batch.column("parts"), np.int32).astype(np.int64)
            code = from_binary(batch.column("code"), np.uint8)
            points = np.pad(points.reshape(len(points), parts, width), ((0, 0), (0, 0), (0, 1)), constant_values=1)
            for part in range(parts):
                order = np.argsort(code[:, part], kind="stable")
                held, first = np.unique(code[order, part], return_index=True)
                sums[part, held] += np.add.reduceat(points[order, part], first)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["place", "total"])

    sums = np.zeros(codebooks.size + parts * size, np.int64)
    # one row for each number in the codebooks, however many vectors there are
    for place, value in table.mapInArrow(total, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        sums[place] = value
    sums = sums.reshape(parts, size, width + 1)
    held = sums[..., -1:]
    return np.where(held > 0, sums[..., :-1] // np.maximum(held, 1), codebooks)


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> VectorCodes:
    """Codebooks of integers floor(scale * x), fitted to all vectors in ``rounds`` rounds, and each vector's code.

    The codebooks start as the parts of the vectors with the least keys (equal
    keys by their vectors, a null key last), fewer than ``entries`` if there
    aren't as many.  Null vectors and those with null, NaN or infinite entries
    are left out; repeated rows count each.  Only the three named columns are
    read.  Without vectors the result is empty.  Vectors of different lengths,
    or of a length that ``parts`` doesn't divide, raise ValueError.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    found = finite_vectors(vectors, key, vector, label).withColumnRenamed("0", "label")
    size = dimension(found)
    if (size or 0) % parts:
        raise ValueError(f"vectors of {size} entries can't be cut into {parts} equal parts")
    first = found.select("key", "vector").orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).toArrow()
    seeds = scaled_integers(first.column("vector").combine_chunks(), scale, BITS).reshape(first.num_rows, parts, -1) \
        if first.num_rows else np.zeros((1, parts, 0), np.int64)
    codebooks = seeds.transpose(1, 0, 2)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = scaled_integers(batch.column("vector"), scale, BITS)
            # at first every part is in the ball of entry 0
            code = np.zeros((len(points), parts), np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), as_binary(points.astype(np.int32)), as_binary(code),
                 pa.array(np.zeros(len(points), np.int64))], ["key", "label", "parts", "code", "error"])

    kinds = ", ".join(f"`{c}` {found.schema[c].dataType.simpleString()}" for c in ("key", "label"))
    table = found.mapInArrow(cut, f"{kinds}, parts binary, code binary, error long")
    for _ in range(rounds):
        table = written(_assigned(table, codebooks), "vector_codes")
        codebooks = _refitted(table, codebooks)
    return VectorCodes(_assigned(table, codebooks).drop("parts"), codebooks, scale)


def restore_vectors(codes: VectorCodes) -> DataFrame:
    """(key, vector): the vectors that the codes stand for, in the middle of each rounded-down step."""
    codebooks, scale = codes.codebooks, codes.scale

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = from_binary(batch.column("code"), np.uint8)
            entries = codebooks[np.arange(len(codebooks)), code].reshape(len(code), -1)
            values = ((entries + 0.5) / scale).astype(np.float32)
            offsets = pa.array(np.arange(len(code) + 1, dtype=np.int32) * values.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], ["key", "vector"])

    return codes.rows.select("key", "code").mapInArrow(
        restore, f"key {codes.rows.schema['key'].dataType.simpleString()}, vector array<float>")
