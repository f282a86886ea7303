"""Near copies by MinHash: one-permutation sketches, banded buckets and star-shaped candidates.

A text's shingle hashes are dealt to BANDS * ROWS bins, and the least hash of
each bin forms the sketch, so one pass over the hashes gives all of it.  A bin
without hashes borrows from the first filled bin in an order of its own, drawn
once for all texts, so two sketches still agree in a place with the
probability that their sets are alike (optimal densification).

ROWS places form a band, and texts that agree in a band share a bucket.  Two
sets that are 85 % alike share none with a probability of 6e-9.  A bucket's
members are not paired with each other but with one centre
(:mod:`innsight.llm.buckets`).  Every candidate is confirmed on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.buckets import linked_groups, with_root
from innsight.llm.packing import PACKED, pack, runs, unpack
from innsight.llm.rows import part_count, saved, written
from innsight.llm.shingle_sets import set_names, sets_of, shingle_sets
from innsight.llm.words import mix, slices

WORDS = 5
PERCENT = 85
BANDS = 40
ROWS = 6


def _lenders(bins: int) -> np.ndarray:
    """For each bin, the order in which it looks for a filled one."""
    return np.random.Generator(np.random.PCG64(7)).permuted(np.tile(np.arange(bins), (bins, 1)), axis=1)


def sketches(hashes: np.ndarray, ends: np.ndarray, lenders: np.ndarray) -> np.ndarray:
    """The least hash of each bin, one row per set, with empty bins filled from others.

    ``hashes`` are distinct and in order within each set, so a bin's hashes follow each other.
    """
    bins = len(lenders)
    row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    place = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    at = runs(row, place)
    values, filled = np.zeros((len(ends) - 1, bins), np.uint64), np.zeros((len(ends) - 1, bins), bool)
    values[row[at], place[at]], filled[row[at], place[at]] = hashes[at], True
    who, empty = np.nonzero(~filled & (np.diff(ends) > 0)[:, None])
    for step in range(bins):
        if not len(who):
            break
        lender = lenders[empty, step]
        found = filled[who, lender]
        values[who[found], empty[found]] = values[who[found], lender[found]]
        who, empty = who[~found], empty[~found]
    return values


def buckets_of(values: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of each sketch."""
    parts = values.reshape(len(values), bands, -1)
    out = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return out


def _own_shingles(table: pa.Table) -> pa.Table:
    """How many shingles of a part each class holds alone."""
    keys, members, _ = unpack(table)
    order = np.argsort(keys)
    at = runs(keys[order])
    alone = members[order][at][np.diff(np.append(at, len(keys))) == 1]
    names, counts = np.unique(alone, return_counts=True)
    return pa.table({"class": names.view(np.int64), "own": counts})


def _own(sets: DataFrame, parts: int) -> DataFrame:
    """(class, own): shingles that no other class of ``sets`` has, for classes with any."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            held = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("shingles")]
            names = np.repeat(batch.column("class").to_numpy().view(np.uint64), [len(x) for x in held])
            if len(names):
                yield pack(np.concatenate(held), names, np.zeros(len(names), np.uint32), parts, of_key=True)

    dealt = sets.mapInArrow(deal, PACKED).groupBy("part").applyInArrow(_own_shingles, "class long, own long")
    return dealt.groupBy("class").agg(F.sum("own").alias("own"))


def minhash_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT,
    bands: int = BANDS, rows: int = ROWS,
) -> DataFrame:
    """One row per document: ``key``, n_shingles, component_id (the least key of its group) and kept.

    Documents link where ``100 * |A and B| >= percent * |A or B|`` for their
    sets of shingles of lower-cased words, and groups are connected by links.
    ``kept`` marks the first document of each group: with a repeated key, every
    row that has it.  Null and empty texts link with nothing and are kept; a
    null key never names a group that has another, and isn't kept in one.
    Columns other than ``key`` and ``text`` are ignored.  For a lower
    ``percent`` take fewer ``rows`` a band, or some links stay unseen.
    """
    parts, lenders = part_count(docs, text), _lenders(bands * rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            hashes, ends = shingle_sets(batch.column(text), words)
            found = buckets_of(sketches(hashes, ends, lenders), bands).view(np.int64)
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * bands)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("text_key"), pa.array(np.diff(ends)), pa.array(set_names(hashes, ends).view(np.int64)),
                 pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], [key, "text_key", "n_shingles", "class", "buckets"])

    kind = docs.schema[key].dataType.simpleString()
    keyed = docs.select(key, text, F.xxhash64(text).alias("text_key"))
    placed = written(keyed.mapInArrow(
        describe, f"`{key}` {kind}, text_key long, n_shingles long, class long, buckets array<long>"), "minhash")
    classes = placed.where("n_shingles > 0").groupBy("class").agg(F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets"))
    held = classes.select("class", "n", F.explode("buckets").alias("bucket"))
    shared = held.groupBy("bucket").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x <> y")
    held = saved(held.join(shared.select("bucket"), "bucket"))
    sets = sets_of(keyed, placed, held.select("class").distinct(), text, words)

    # a partner of m shingles shares at most n - own, and at least percent * (n + m) / (100 + percent)
    most = F.floor((F.col("n") - F.coalesce("own", F.lit(0))) * (100 + percent) / percent) - F.col("n")
    members = saved(held.join(_own(sets, parts), "class", "left").select(
        "bucket", "class", "n", most.alias("most"), F.coalesce("own", F.lit(0)).alias("own")))
    centre = members.groupBy("bucket").agg(F.min(F.struct("own", "class", "n", "most")).alias("centre"))
    stars = members.join(centre, "bucket").where(
        "class <> centre.class and n <= centre.most and centre.n <= most").select(
        F.least("class", "centre.class").alias("a"), F.greatest("class", "centre.class").alias("b")).distinct()
    groups = with_root(placed.drop("buckets"), linked_groups(members.drop("own"), stars, sets, percent))
    least = groups.where("n_shingles > 0").groupBy("root").agg(F.min(key).alias("least"))
    found = groups.join(least, "root", "left").select(
        key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col(key)).alias("component_id"))
    return found.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
