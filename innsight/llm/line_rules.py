"""Quality rules that clean a text line by line and then judge what is left.

Each line with a word is tested by three rules:

* punctuation: a quarter or more of its visible characters are ASCII
  punctuation, or it has :data:`PROSE_WORDS` words and no closing mark;
* navigation: two or more ``|``, ``>`` or bullet separators between words;
* boilerplate: a licence, copyright, cookie or script notice.

Lines that fail are removed.  A document is rejected when it has too few
words, repeats itself too much, or loses more than half of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from innsight.llm.words import Text, Words, chain, mix, slices, split_lines, split_words, text_bytes

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_LOST = 0.5
PUNCTUATION_SHARE = 0.25
PROSE_WORDS = 12
BOILERPLATE = re.compile(
    rb"licensed under|all rights reserved|copyright (?:\(c\)|\xc2\xa9|[12][0-9]{3})|\xc2\xa9 ?[12][0-9]{3}"
    rb"|terms of (?:use|service)|privacy policy|accept (?:all )?cookies|enable javascript|is licensed|spdx-license",
    re.IGNORECASE,
)
RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_lines long, n_failed_lines long, lost_share double, clean_text string"
)

_BYTES = np.arange(256)
_PUNCTUATION = ((_BYTES > 32) & (_BYTES < 48)) | ((_BYTES > 57) & (_BYTES < 65)) | (
    (_BYTES > 90) & (_BYTES < 97)) | ((_BYTES > 122) & (_BYTES < 127))
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_SYMBOL = np.isin(_BYTES, list(b"[#*$%&|<>]"[1:-1]))
_BAR = np.isin(_BYTES, list(b"|>"))
_CLOSING = np.isin(_BYTES, list(b".!?:;\"')]"))


def _repeated_words(words: Words, rows: int) -> np.ndarray:
    """Per row, the words inside a three-word window that the row holds at least twice."""
    if len(words.row) < 3:
        return np.zeros(rows, np.int64)
    inside = np.flatnonzero(words.row[:-2] == words.row[2:])
    keys = mix(chain(words.hashes, 3)[inside] + words.row[inside].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words.row), bool)
    for shift in range(3):
        covered[inside[again] + shift] = True
    return np.bincount(words.row[covered], minlength=rows)


def _line_sums(flags: np.ndarray, start: np.ndarray) -> np.ndarray:
    return np.add.reduceat(flags, start, dtype=np.int64) if len(start) else np.zeros(0, np.int64)


def _failed_lines(text: Text, start: np.ndarray, line_words: np.ndarray) -> np.ndarray:
    """Which lines break a rule; lines without words never do."""
    data = text.data
    visible = _line_sums(~_SPACE[data], start)
    dense = _line_sums(_PUNCTUATION[data], start) >= PUNCTUATION_SHARE * np.maximum(visible, 1)
    last = np.maximum.accumulate(np.where(_SPACE[data], -1, np.arange(len(data)))) if len(data) else data
    ends = np.append(start[1:], len(data)) - 1
    # a line may close with an ellipsis or quotation mark outside ASCII (bytes E2 80 xx, C2 BB)
    final = data[last[ends]] if len(start) else data
    wide = (data[last[ends] - 1] == 0x80) | (final == 0xBB) if len(start) else np.zeros(0, bool)
    open_prose = (line_words >= PROSE_WORDS) & ~_CLOSING[final] & ~wide
    links = _line_sums(_BAR[data], start) >= 2
    notice = np.zeros(len(start), bool)
    raw = data.tobytes()
    for found in BOILERPLATE.finditer(raw):
        notice[np.searchsorted(start, found.start(), side="right") - 1] = True
    return (dense | open_prose | links | notice) & (line_words > 0)


def _judge(batch: pa.RecordBatch, column: str) -> dict[str, object]:
    text = text_bytes(batch.column(column))
    words = split_words(text)
    n_words = words.counts.astype(np.int64)
    in_word = ~_SPACE[text.data]
    line_hash, line_row, start = split_lines(text)
    line_of = np.searchsorted(start, words.start, side="right") - 1
    line_words = np.bincount(line_of, minlength=len(start))

    spoken = np.flatnonzero(line_words > 0)
    keys = mix(line_hash[spoken] + line_row[spoken].astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    copies = np.ones(len(spoken), bool)
    copies[first] = False

    failed = _failed_lines(text, start, line_words)
    lost = np.bincount(line_row, weights=line_words * failed, minlength=text.rows) / np.maximum(n_words, 1)
    repeated = _repeated_words(words, text.rows)
    base_failed = (n_words < MIN_WORDS) | (repeated > MAX_REPEATED * n_words)

    clean = batch.column(column).to_pylist()
    bounds = np.append(start, len(text.data))
    for row in np.unique(line_row[failed]):
        a, b = np.searchsorted(line_row, [row, row + 1])
        kept = [text.data[bounds[i]: min(bounds[i + 1], text.offsets[row + 1])].tobytes() for i in range(a, b)
                if not failed[i]]
        clean[row] = b"".join(kept).decode().removesuffix("\n")
    return {
        "n_words": n_words,
        "word_chars": text.total(in_word & ((text.data & 0xC0) != 0x80)),
        "n_symbols": text.total(_SYMBOL[text.data]),
        "n_dup_lines": np.bincount(line_row[spoken][copies], minlength=text.rows),
        "n_repeat_words": repeated,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost <= MAX_LOST),
        "n_lines": np.bincount(line_row[spoken], minlength=text.rows),
        "n_failed_lines": np.bincount(line_row[failed], minlength=text.rows),
        "lost_share": lost,
        "clean_text": pa.array(clean, pa.string()),
    }


def clean_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, its counts, the verdict ``kept`` and ``clean_text``.

    Every input row gives one output row, repeated ones too.  A null text
    counts as empty (``clean_text`` stays null); empty texts are not kept.
    Columns other than ``key`` and ``text`` are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = {name: pa.array(values) for name, values in _judge(batch, text).items()}
            yield pa.RecordBatch.from_arrays([batch.column(key), *found.values()], [key, *found])

    rows = docs.select(key, text)
    return rows.mapInArrow(judge, f"`{key}` {rows.schema[key].dataType.simpleString()}, {RESULT}")
