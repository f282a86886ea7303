"""Shingle sets of texts: one hash names each different set, and linked sets are told by an exact comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.ranking import broadcast_if_small
from innsight.llm.rows import saved
from innsight.llm.words import distinct_by_row, mix, shingles, slices, split_words, text_bytes

BROADCAST_TEXTS = 1_000_000


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles in order by row, and where each row's begin (with a last end)."""
    words = split_words(text_bytes(texts, lower=True))
    hashes, rows = distinct_by_row(*shingles(words, n))
    return hashes, np.searchsorted(rows, np.arange(len(texts) + 1))


def set_names(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One even hash for each row's whole set; 0 for an empty set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))])
    sizes = np.diff(ends)
    names = mix(sums[ends[1:]] - sums[ends[:-1]] + sizes.astype(np.uint64)) & ~np.uint64(1)
    return np.where(sizes > 0, names, np.uint64(0))


def sets_of(keyed: DataFrame, rows: DataFrame, wanted: DataFrame, text: str, words: int) -> DataFrame:
    """(class, shingles) of the ``wanted`` classes, each from one of its texts, written down.

    ``keyed`` has the texts with their ``text_key``, ``rows`` the class of each text_key.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            hashes, ends = shingle_sets(batch.column(text), words)
            sets = [hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(sets, pa.binary())], ["class", "shingles"])

    one = rows.groupBy("class").agg(F.min("text_key").alias("text_key")).join(wanted, "class")
    texts = keyed.join(broadcast_if_small(saved(one), BROADCAST_TEXTS), "text_key").groupBy("class").agg(F.min(text).alias(text))
    return saved(texts.select("class", text).mapInArrow(build, "class long, shingles binary"))


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b and further columns) with ``100 * |A and B| >= percent * |A or B|``."""
    columns = pairs.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(columns).filter(pa.array(keep, pa.bool_()))

    sided = pairs.join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("set_b")), "b")
    sided = sided.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("set_a")), "a")
    return sided.select(*columns, "set_a", "set_b").mapInArrow(compare, pairs.schema)
