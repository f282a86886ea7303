"""Line de-duplication by log templates.

Lines are parsed as logs are: a tree of fixed depth sorts them by their
number of words and then by their leading words.  Below a leaf, fields that
vary are generalised: every word with a digit, and in longer lines either of
two runs of words behind the leading ones.  What remains is a template.  It
needs :data:`MIN_FIXED` words that don't vary: rows of numbers or dates have
fewer, and are compared by their exact text.

Passages also recur inside lines with other text around them.  So long lines
are cut at sentence ends too, and every run of whole sentences that just
reaches :data:`LONG_LINE` words has a template as well.

A template recurs if at least :data:`MIN_TEXTS` groups of unlike texts have it,
or :data:`LONG_TEXTS` if it is long, as chance hardly repeats that many words.
Copies of a whole document share all their lines too, but dropping those would
lose the document.  So each template gets leaders: the first of its texts, the
first of those unlike this leader, and so on.  Leaders are unlike each other,
however many copies each of them has.  Texts are compared by bits of minhashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.rows import packed, unpacked, written
from innsight.llm.words import Text, Words, chain, distinct, mix, slices, split_lines, split_words, text_bytes

MIN_TEXTS = 3
LONG_TEXTS = 2
MIN_WORDS = 3
MIN_FIXED = 3
ALIKE = 0.7
LEADING = 3
LONG_LINE = 12
SIGNS = 128

_DIGIT, _SPACE, _STOP, _CLOSING = (np.isin(np.arange(256), list(x)) for x in (b"0123456789", b" \t\n\v\f\r", b".!?", b"\"')]"))


def _signs(words: Words, rows: int) -> np.ndarray:
    """SIGNS bits per row, as columns of 64; two rows agree in a bit more often the more word pairs they share."""
    bits = np.zeros((SIGNS // 64, rows), np.uint64)
    full = np.flatnonzero(words.counts)
    if not len(full):
        return bits.view(np.int64)
    # a row's last pair reaches into the next row, which adds one stray value
    pairs = np.append(chain(words.hashes, 2), words.hashes[-1:])
    first = (np.cumsum(words.counts) - words.counts)[full]
    for k in range(SIGNS):
        least = np.minimum.reduceat(pairs * np.uint64(2 * k * 0x9E3779B97F4A7C15 + 1 & (1 << 64) - 1), first)
        bits[k // 64, full] |= (mix(least) & np.uint64(1)) << np.uint64(k % 64)
    return bits.view(np.int64)


def _sentence_runs(stops: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the shortest runs of LONG_LINE words or more from each sentence on, and up to each.

    ``stops`` tells which words end a sentence or line; lines reach from ``first`` to ``end``.
    """
    ends = np.flatnonzero(stops) + 1
    starts = np.append(0, ends[:-1])
    line = np.searchsorted(first, starts, side="right") - 1
    on = starts[starts + LONG_LINE <= end[line]]
    up_to = ends[ends - LONG_LINE >= first[line]]
    runs = distinct(np.concatenate([
        on << 32 | ends[np.searchsorted(ends, on + LONG_LINE)],
        starts[np.searchsorted(starts, up_to - LONG_LINE, side="right") - 1] << 32 | up_to]))
    return runs >> 32, runs & 0xFFFFFFFF


def templates(text: Text, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(template, row, span) of every line of at least MIN_WORDS words, and of the sentences of long lines.

    A template is odd if it is long.  A span has the first byte in its upper
    half and the end in its lower half, both counted from the text's start.
    """
    if not len(words.start):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    line = np.searchsorted(split_lines(text)[2], words.start, side="right") - 1
    first = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]]))
    size = np.diff(np.append(first, len(line)))
    end = first + size
    place = np.arange(len(line)) - np.repeat(first, size)
    digits = np.add.reduceat(_DIGIT[text.data].astype(np.int64), words.start) > 0
    fixed = np.concatenate([[0], np.cumsum(~digits)])
    n_fixed = fixed[end] - fixed[first]
    general = np.where(digits, np.uint64(1), words.hashes)
    coded = mix(np.where(np.repeat(n_fixed >= MIN_FIXED, size), general, words.hashes)
                + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(coded)])
    whole = sums[end] - sums[first] + size.astype(np.uint64)

    def is_long(n_words: np.ndarray, n_fixed: np.ndarray) -> np.ndarray:
        return (n_words >= LONG_LINE) & ((n_fixed < MIN_FIXED) | (2 * n_fixed >= LONG_LINE))

    kept, long = np.flatnonzero(size >= MIN_WORDS), np.flatnonzero(size >= LONG_LINE)
    found = [(whole[kept], first[kept], end[kept], is_long(size[kept], n_fixed[kept]))]
    half = first[long] + LEADING + (size[long] - LEADING) // 2
    for number, (a, b) in enumerate(((first[long] + LEADING, half), (half, end[long])), 1):
        left = n_fixed[long] - (fixed[b] - fixed[a])
        parts = (mix(whole[long] - (sums[b] - sums[a])) + np.uint64(number), first[long], end[long], left >= LONG_LINE)
        found.append(tuple(x[left >= MIN_FIXED] for x in parts))

    length = np.add.reduceat((~_SPACE[text.data]).astype(np.int64), words.start)
    after = words.start + length
    last = text.data[after - 1]
    stops = _STOP[np.where(_CLOSING[last] & (length > 1), text.data[after - 2], last)]
    stops[end - 1] = True
    a, b = _sentence_runs(stops, first, end)
    n_fixed = fixed[b] - fixed[a]
    runs = []
    for values in (general, words.hashes):  # by neighbours, as a run's place in its line doesn't matter
        links = np.concatenate([[np.uint64(0)], np.cumsum(chain(values, 2))])
        runs.append(mix(links[b - 1] - links[a] + mix(values[a])) + np.uint64(3))
    found.append((np.where(n_fixed >= MIN_FIXED, *runs), a, b, is_long(b - a, n_fixed)))

    code, a, b, long = (np.concatenate(x) for x in zip(*found, strict=True))
    row = words.row[a]
    start = text.offsets[row]
    return mix(code) & ~np.uint64(1) | long.astype(np.uint64), row, words.start[a] - start << 32 | after[b - 1] - start


def recurring_lines(docs: DataFrame, text: str = "text", min_texts: int = MIN_TEXTS) -> DataFrame:
    """(text_key, spans): for each text that has any, where its lines and sentences with a recurring template are.

    ``text_key`` is ``xxhash64(text)``, so equal texts share a row.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            data = text_bytes(batch.column(text), lower=True)
            words = split_words(data)
            found, row, span = templates(data, words)
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(keys[row]), pa.array(span),
                 *[pa.array(bits[row]) for bits in _signs(words, data.rows)]],
                ["template", "text_key", "span", *signs])

    signs = [f"signs{k}" for k in range(SIGNS // 64)]
    rows = docs.where(F.col(text).isNotNull()).select(text, F.xxhash64(text).alias("text_key"))
    parsed = written(rows.mapInArrow(
        parse, ", ".join(["template long, text_key long, span long", *[f"{name} long" for name in signs]])), "line_templates")
    # tables are written before each join, so that a template of very many texts can be spread over tasks
    common = parsed.groupBy("template").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
    shared = parsed if min_texts < 2 else written(parsed.join(written(
        common.where("low <> high").select("template"), "common_templates"), "template"), "shared_templates")
    rest, recurring = shared, []
    for number in range(1, min_texts + 1):
        leaders = written(rest.groupBy("template").agg(
            *[F.min_by(name, "text_key").alias(f"leader_{name}") for name in signs]), "template_leaders")
        if number == min_texts:
            recurring.append(leaders.select("template"))
            break
        if number == LONG_TEXTS:
            is_long = F.col("template").bitwiseAND(F.lit(1)) == 1
            recurring.append(leaders.where(is_long).select("template"))
            leaders = leaders.where(~is_long)
        differing = sum((F.bit_count(F.col(name).bitwiseXOR(F.col(f"leader_{name}"))) for name in signs), F.lit(0))
        rest = written(rest.join(leaders, "template").where(differing > SIGNS * (1 - ALIKE) / 2).select(
            "template", "text_key", *signs), "unlike_texts")
    return shared.join(reduce(DataFrame.union, recurring), "template").groupBy("text_key").agg(
        F.collect_set("span").alias("spans"))


def without_spans(text: str, spans: list[int]) -> tuple[str, int]:
    """``text`` without these spans and without lines that they leave blank, and the number of lines they touch."""
    data, lines, touched, begin, number = text.encode(), [], 0, 0, 0
    spans = sorted(spans)
    for line in data.split(b"\n"):
        end, at, parts = begin + len(line), begin, []
        while number < len(spans) and spans[number] >> 32 < end:
            parts.append(data[at: spans[number] >> 32])
            at = max(at, spans[number] & 0xFFFFFFFF)
            number += 1
        if parts:
            touched += 1
            line = (parts[0] + b"".join(part.lstrip(b" \t") for part in [*parts[1:], data[at:end]])).rstrip(b" \t")
        if not parts or line.strip():
            lines.append(line)
        begin = end + 1
    return b"\n".join(lines).decode(), touched


def drop_recurring_lines(docs: DataFrame, text: str = "text", min_texts: int = MIN_TEXTS) -> DataFrame:
    """``docs`` without lines and sentences whose template recurs across texts.

    The column ``dropped_lines`` counts the lines that went or lost sentences.
    All rows stay, also where no text is left.  Lines end at ``\\n``; lines of
    fewer than MIN_WORDS words stay.  Null texts stay null.  Other columns
    pass through, except that ``dropped_lines`` is replaced.
    """
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        left = [(None, 0) if x is None else without_spans(x, at) for x, at in rows]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in left], pa.string()), pa.array([n for _, n in left], pa.int64())], ["text", "touched"])

    docs = docs.drop("dropped_lines")
    joined = packed(docs, text).join(recurring_lines(docs, text, min_texts), F.xxhash64(text) == F.col("text_key"), "left")
    left = F.arrow_udf(cut, "text string, touched long")(F.when(F.col("spans").isNotNull(), F.col(text)), F.col("spans"))
    found = joined.select(text, "rest", "spans", left.alias("left")).select(
        F.when(F.col("spans").isNull(), F.col(text)).otherwise(F.col("left.text")).alias(text), "rest",
        F.col("left.touched").alias("dropped_lines"))
    return found.select(*unpacked(found, docs, text), "dropped_lines")
