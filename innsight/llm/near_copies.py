"""Near copies: an exact Jaccard join of word-shingle sets by universe partition.

Two texts link when ``100 * |A and B| >= percent * |A or B|`` for their sets
of five-word shingles.  The join works in four steps:

1. Equal sets become one class.  Classes fall into size bands, and a band
   cuts the universe of shingle hashes into segments.  A class's shingles in
   one segment form one signature.  It signs for its own band, and for the
   band below if a partner may lie there.  The lowest band, sets of fewer than
   SMALL shingles, has segments so narrow that each holds one shingle.
2. Linked sets differ in at most H shingles, so at most H of a class's S
   signatures are missing from its partner, and S - H are shared.  A class may
   therefore pass over its S - H - 1 costliest signatures, those with the most
   holders; whoever shares fewer than S - H has no partner.  Common passages
   drop out here, without a cap.
3. Two classes meet at the rarest signature they share, so neither shares any
   that is rarer still.  The number of those bounds the size of a possible
   partner, which spares most comparisons within large groups of similar texts.
4. What is left is compared exactly: every text with one partner, the holder
   that has least of its own, then those that may still link and aren't in one
   group yet.  Components of the verified links give every text its group.

A large set's segments could hold so many shingles together that S doesn't
exceed H; with the sizes used here that has a chance below 1e-11 a set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.buckets import linked_groups, with_root
from innsight.llm.packing import PACKED, pack, runs, unpack
from innsight.llm.rows import packed, part_count, saved, unpacked
from innsight.llm.shingle_sets import set_names, sets_of, shingle_sets
from innsight.llm.words import mix, slices

WORDS = 5
PERCENT = 75
SMALL = 512
MOST = 0xFFFF
DENSITY = 0.5
BUFFER = 1_000_000
_HOLDERS = "bucket long, class long, n int, most int"


def signatures(hashes: np.ndarray, ends: np.ndarray, classes: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """(signature, class, size and number of signatures) of each set and band it signs for."""
    sizes = np.diff(ends)
    lowest = SMALL.bit_length() - 2
    band = np.maximum(np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64), lowest)
    found = []
    for below in (0, 1):
        chosen = np.flatnonzero(
            (band > lowest) & (100 * ((1 << band) - 1) >= percent * sizes) if below else sizes > 0)
        if not len(chosen):
            continue
        n, own = sizes[chosen], band[chosen] - below
        segments = np.where(own == lowest, 1 << 32, (DENSITY * (2 << own)).astype(np.int64)).astype(np.uint64)
        members = np.repeat(ends[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())
        row = np.repeat(np.arange(len(chosen)), n)
        segment = (hashes[members] >> np.uint64(32)) * segments[row] >> np.uint64(32)
        at = runs(row, segment)
        sign = mix(np.add.reduceat(mix(hashes[members] + own[row].astype(np.uint64)), at) + segment[at]) | np.uint64(1)
        held = np.bincount(row[at], minlength=len(chosen))
        # a class signs for two bands under two names, told apart by the lowest bit
        name = classes[chosen] & ~np.uint64(1) | np.uint64(below)
        size = np.minimum(n, MOST) << 16 | np.minimum(held, MOST)
        found.append((sign, name[row[at]], size[row[at]]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (hashes[:0], hashes[:0], sizes[:0])


def _shared(table: pa.Table, parts: int) -> pa.Table:
    """One part's signatures with several holders, dealt on by holder with the number of holders.

    Signature 0 carries a class's size and number of signatures.
    """
    members, keys, sizes = unpack(table)
    order = np.lexsort((members, keys))
    order = order[runs(keys[order], members[order])]  # equal sets of several slices count once
    keys, members, sizes = keys[order], members[order], sizes[order]
    at = runs(keys)
    holders = np.repeat(np.diff(np.append(at, len(keys))), np.diff(np.append(at, len(keys))))
    many = holders > 1
    keys, members, sizes, holders = keys[many], members[many], sizes[many], holders[many]
    names, first = np.unique(members, return_index=True)
    return pa.Table.from_batches([pack(
        np.concatenate([keys, np.zeros(len(names), np.uint64)]), np.concatenate([members, names]),
        np.concatenate([np.minimum(holders, 0xFFFFFFFF), sizes[first]]), parts, by_member=True)])


def _cheapest(table: pa.Table, parts: int, percent: int) -> pa.Table:
    """Each class's cheapest signatures, dealt back by signature with its size and its largest possible partner."""
    keys, members, weights = unpack(table)
    order = np.lexsort((keys, weights, keys > 0, members))
    keys, members, weights = keys[order], members[order], weights[order].astype(np.int64)
    at = runs(members)
    sizes = weights[at]
    n, held = sizes >> 16, sizes & MOST
    counts = np.diff(np.append(at, len(members)))
    notes = np.add.reduceat(keys == 0, at, dtype=np.int64) if len(at) else counts
    shared = counts - notes
    below = (members[at] & np.uint64(1)).astype(np.int64)
    low = 1 << np.floor(np.log2(np.maximum(n, 1))).astype(np.int64)
    partner = np.where(below == 1, low - 1, n * 100 // percent)
    one_each = held == n
    need = np.where(one_each, -(-percent * n // 100), held - (n + partner) * (100 - percent) // (100 + percent))
    huge = (n >= MOST) | (held >= MOST)
    need = np.where(huge, 1, np.maximum(need, 1))
    place = np.arange(len(members)) - np.repeat(at + notes, counts)
    kept = (keys > 0) & (place <= np.repeat(shared - need, counts))

    # a partner that meets the class here lacks all its rarer signatures
    lowest = SMALL.bit_length() - 2
    single = np.maximum(np.floor(np.log2(np.maximum(n, 1))).astype(np.int64), lowest) - below == lowest
    lacking, size = np.repeat(held - shared, counts) + place, np.repeat(n, counts)
    largest = size * 100 // percent
    most = np.where(
        np.repeat(single, counts),
        # each stands for a shingle that isn't common
        (size - lacking) * (100 + percent) // percent - size,
        # each stands for a shingle that only one of the two has
        np.where(lacking * (100 + percent) <= (100 - percent) * (size + largest), largest, 0))
    most = np.where(np.repeat(huge, counts), MOST, np.clip(most, 0, MOST))
    kept &= np.repeat(huge, counts) | (100 * most >= percent * size)
    room = np.where(np.repeat(huge, counts), 0, size) << 16 | most
    return pa.Table.from_batches([pack(keys[kept], members[kept], room[kept], parts)])


def _first_partners(table: pa.Table) -> pa.Table:
    """For each class of a part, the one that has least of its own among those it shares a signature with."""
    keys, members, room = unpack(table)
    members, room = members & ~np.uint64(1), room.astype(np.int64)
    own = (room >> 16) - (room & MOST)
    order = np.lexsort((members, own, keys))
    members, own = members[order], own[order]
    at = runs(keys[order])
    first = np.repeat(at, np.diff(np.append(at, len(members))))
    partner, least = members[first], own[first]
    order = np.lexsort((partner, least, members))
    order = order[(partner != members)[order]]
    order = order[runs(members[order])]
    return pa.table({
        "class": members[order].view(np.int64), "own": least[order], "partner": partner[order].view(np.int64)})


def near_copy_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per document: ``key``, n_shingles, component_id (the least key of its group), text_group and text_key.

    Groups are connected: two texts of a group may link only through others.
    Each row counts as a document, repeated keys included.  Null and empty
    texts have no shingles and form a group of their own row; a null key
    never names a group that has another.  ``text_group`` numbers the groups of
    texts with words, ``text_key`` is ``xxhash64(text)``.  Columns other than ``key`` and ``text`` are ignored.
    """
    parts = part_count(docs, text)
    kind = docs.schema[key].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            hashes, ends = shingle_sets(batch.column(text), words)
            classes = set_names(hashes, ends).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("text_key"), pa.array(np.diff(ends)), pa.array(classes)],
                [key, "text_key", "n_shingles", "class"])

    def packed(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        signs, members, needs = (np.concatenate(x) for x in zip(*held, strict=True))
        return pack(members, signs, needs, parts, by_member=True, of_key=True)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, seen = [], 0, set()
        for batch in slices(batches, text):
            hashes, ends = shingle_sets(batch.column(text), words)
            classes = set_names(hashes, ends)
            new = np.zeros(len(classes), bool)
            for i, c in enumerate(classes.tolist()):
                new[i] = c not in seen
                seen.add(c)
            found = signatures(hashes, ends, np.where(new, classes, np.uint64(0)), percent)
            live = found[1] > 1
            held.append(tuple(x[live] for x in found))
            size += int(live.sum())
            if size >= BUFFER:
                yield packed(held)
                held, size, seen = [], 0, set()
        if size:
            yield packed(held)

    keyed = docs.select(key, text, F.xxhash64(text).alias("text_key"))
    rows = saved(keyed.mapInArrow(describe, f"`{key}` {kind}, text_key long, n_shingles long, class long"))
    holders = saved(
        docs.select(text).mapInArrow(sign, PACKED)
        .groupBy("part").applyInArrow(lambda t: _shared(t, parts), PACKED)
        .groupBy("part").applyInArrow(lambda t: _cheapest(t, parts, percent), PACKED)
    )
    members = holders.mapInArrow(_open_rows, _HOLDERS)
    sets = sets_of(keyed, rows, members.select("class").distinct(), text, words)
    first = holders.groupBy("part").applyInArrow(_first_partners, "class long, own long, partner long").groupBy("class").agg(
        F.min(F.struct("own", "partner")).alias("best"))
    stars = first.select(F.least("class", "best.partner").alias("a"), F.greatest("class", "best.partner").alias("b")).distinct()
    placed = with_root(rows, linked_groups(members.distinct(), stars, sets, percent))
    least = placed.where("n_shingles > 0").groupBy("root").agg(F.min(key).alias("component_id"))
    return placed.join(least, "root", "left").select(
        key, "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(key)).alias("component_id"),
        F.col("root").alias("text_group"), "text_key",
    )


def _open_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, members, room = unpack(pa.Table.from_batches([batch]))
        room = room.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array((members & ~np.uint64(1)).view(np.int64)),
             pa.array((room >> 16).astype(np.int32)), pa.array((room & MOST).astype(np.int32))],
            ["bucket", "class", "n", "most"])


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the least key (null last).

    Rows without words (null and empty texts) aren't copies and all stay.
    """
    first = near_copy_groups(docs, key, text).where("n_shingles > 0").groupBy("text_group").agg(
        F.min(F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), "text_key")).alias("first"))
    first = first.select(F.xxhash64("first.key", "first.text_key").alias("row"))
    # the same key can hold the same text several times; one of these rows stays
    once = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    rows = packed(docs, key, text)
    spoken = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = rows.where(spoken).withColumn("row", F.xxhash64(key, F.xxhash64(text))).join(first, "row").withColumn("once", once)
    kept = kept.where("once = 1").select(*rows.columns).unionByName(rows.where(~spoken))
    return kept.select(*unpacked(kept, docs, key, text))
