"""Words, shingles and lines of whole Arrow text columns, as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Every function works on the bytes of a column at
once, so no Python loop runs per word, and a null text counts as empty.
Hashes have 64 bits and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASK = (1 << 64) - 1
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_POWERS = np.ones(1, np.uint64)


def _powers(n: int) -> np.ndarray:
    """Powers of an odd constant modulo 2**64, at least ``n`` of them."""
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 4096), 0xD6E8FEB86659FD93, np.uint64)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS


def _segment_hashes(data: np.ndarray, starts: np.ndarray, skip: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to the next; bytes in ``skip`` don't count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    table = np.where(skip, np.uint64(0), _BYTE)
    return mix(np.add.reduceat(table[data[starts[0]:]] * _powers(int(lengths.max()))[place], starts - starts[0]))


@dataclass
class Text:
    """The bytes of several texts end to end; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def total(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for each byte."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


@dataclass
class Words:
    """Words in text order: hash, the row each belongs to, its first byte, and words per row."""

    hashes: np.ndarray
    row: np.ndarray
    start: np.ndarray
    counts: np.ndarray


def text_bytes(column: pa.Array, lower: bool = False) -> Text:
    """The UTF-8 bytes of a string column; ``lower`` turns A-Z into a-z."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return Text(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return Text(_LOWER[data] if lower else data, offsets - offsets[0])


def split_words(text: Text) -> Words:
    space = _SPACE[text.data]
    first = ~space
    first[1:] &= space[:-1]
    inner = text.offsets[:-1][text.offsets[:-1] < len(text.data)]
    first[inner] = ~space[inner]  # a text's end also ends its last word
    start = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(start, text.offsets))
    return Words(_segment_hashes(text.data, start, _SPACE), np.repeat(np.arange(text.rows), counts), start, counts)


def split_lines(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first byte of each line that has a byte before its newline."""
    newline = text.data == 10
    first = np.zeros(len(text.data), bool)
    first[1:] = newline[:-1]
    first[text.offsets[:-1][text.offsets[:-1] < len(text.data)]] = True
    start = np.flatnonzero(first)
    skip = np.zeros(256, bool)
    skip[10] = True
    return _segment_hashes(text.data, start, skip), text.row_of(start), start


def hash_word(word: str) -> int:
    """The hash that :func:`split_words` gives this word."""
    return int(split_words(text_bytes(pa.array([word]))).hashes[0])


def chain(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive values, in order."""
    size = max(0, len(hashes) - n + 1)
    out = np.full(size, n, np.uint64)
    for i in range(n):
        out = out * np.uint64(0xA0761D6478BD642F) + hashes[i: i + size]
    return mix(out)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``n`` words; a shorter text is one run of all its words."""
    inside = words.row[: max(0, len(words.row) - n + 1)] == words.row[n - 1:]
    hashes, rows = [chain(words.hashes, n)[inside]], [words.row[: len(inside)][inside]]
    first = np.cumsum(words.counts) - words.counts
    for length in range(1, n):
        short = np.flatnonzero(words.counts == length)
        if len(short):
            hashes.append(chain(words.hashes, length)[first[short]])
            rows.append(short)
    return np.concatenate(hashes), np.concatenate(rows)


def distinct_by_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, hash) pairs, by row and then hash."""
    order = np.argsort(rows, kind="stable")
    hashes, rows = hashes[order], rows[order]
    ends = np.flatnonzero(np.diff(rows, append=-1)) + 1
    for a, b in zip(np.append(0, ends)[:-1], ends, strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order (a plain sort, which beats hashing here)."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each have about ``size`` bytes; every row stays whole."""
    for batch in batches:
        ends = np.cumsum(text_lengths(batch.column(column)))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_lengths(column: pa.Array) -> np.ndarray:
    """Bytes of each text or binary value; a null has none."""
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
