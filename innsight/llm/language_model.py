"""An interpolated modified Kneser-Ney bigram model, counted in Spark.

Counting goes by contexts: each task reduces its texts to distinct word
pairs, which meet in parts by the context's hash.  A part stores its pairs as
sorted hash arrays in the shared folder (:class:`~innsight.llm.shelf.Shelf`)
and passes on in how many contexts it saw each word; these counts meet in
parts by the word's hash.  The number of parts follows the text's size, so a
part stays small however large the corpus is.

To score, workers memory-map the arrays and look up all words of a slice of
texts at once.  Texts never move, and the operating system reads only the
pages that lookups touch.

Words are lower-cased (A-Z).  Each text has one end token more than words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.rows import part_count
from innsight.llm.shelf import Shelf
from innsight.llm.words import Words, mix, slices, split_words, text_bytes
from innsight.session import work_dir

START, END = (mix(np.array([7, 11], np.uint64))[i] for i in (0, 1))
BUFFER_TOKENS = 1_500_000
_PAIRS = "part int, contexts binary, sizes binary, followers binary, counts binary"
_SPREAD = "part int, words binary, spread binary, stats array<long>"
_STATS = "stats array<long>"


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context, token, row) of every token, ends included, in text order."""
    ends = np.cumsum(words.counts + 1) - 1
    rows = np.repeat(np.arange(len(words.counts)), words.counts + 1)
    token = np.full(len(rows), END, np.uint64)
    inner = np.ones(len(rows), bool)
    inner[ends] = False
    token[inner] = words.hashes
    context = np.roll(token, 1)
    context[ends - words.counts] = START
    return context, token, rows


def pair(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(context * np.uint64(0xA0761D6478BD642F) + token)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Equal ranges of hash values, so that sorted hashes are also sorted by part."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct sorted keys, and the sums of each value for them."""
    order = np.argsort(keys)
    at = _runs(keys[order])
    return keys[order][at], *(np.add.reduceat(v[order], at) if len(at) else v for v in values)


def _count_pairs(context: np.ndarray, token: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs by context: context, token, count."""
    order = np.argsort(pair(context, token))
    at = _runs(pair(context[order], token[order]))
    total = np.add.reduceat(count[order], at) if len(at) else count
    context, token = context[order][at], token[order][at]
    order = np.argsort(context, kind="stable")
    return context[order], token[order], total[order]


def _levels(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)]


def _discounts(levels: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more."""
    n1, n2, n3, n4 = levels
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    found = [n - (n + 1) * y * after / here if here and after else n * y * 0.9
             for n, here, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.array([0.0, *(min(max(d, 0.05), n - 0.05) for n, d in enumerate(found, 1))])


@dataclass
class BigramModel:
    """Where the arrays lie, and the corpus totals that scoring needs."""

    shelf: Shelf
    parts: int
    texts: int
    total: int
    vocabulary: int
    pairs: int
    discounts: np.ndarray
    word_discounts: np.ndarray
    spare: float

    def _find(self, keys: np.ndarray, by: np.ndarray, file: str, name: str, fields: tuple[str, ...]) -> list[np.ndarray]:
        """Values stored for each key of ``name`` (0 if none); ``by`` is the sorted hash that sets each key's part."""
        out = [np.zeros(len(keys)) for _ in fields]
        parts = part_of(by, self.parts)
        at = np.append(_runs(parts), len(keys))
        for a, b in zip(at[:-1], at[1:], strict=True):
            arrays = self.shelf.get(f"{file}/{int(parts[a])}")
            stored = arrays[name]
            if not len(stored):
                continue
            place = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
            hit = stored[place] == keys[a:b]
            for values, field in zip(out, fields, strict=True):
                values[a:b][hit] = arrays[field][place[hit]] if field else 1
        return out

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, add-one unigram score and model score (log10)."""
        words = split_words(text_bytes(texts, lower=True))
        context, token, rows = tokens(words)
        n_tokens = words.counts + 1
        if not self.texts:
            zero = np.zeros(len(n_tokens))
            return {"n_tokens": n_tokens, "n_known": zero.astype(np.int64), "base_score": zero, "score": zero.copy()}
        order = np.argsort(token)
        at = _runs(token[order])
        vocabulary = token[order][at]
        number = np.empty(len(token), np.int64)
        number[order] = np.repeat(np.arange(len(at)), np.diff(np.append(at, len(token))))
        count, ones, twos, more = self._find(vocabulary, vocabulary, "pairs", "contexts", ("count", "ones", "twos", "more"))
        (spread,) = self._find(vocabulary, vocabulary, "words", "words", ("spread",))
        count[vocabulary == END] = self.texts  # each text ends once, and nothing follows
        base = np.log10((count + 1) / (self.total + self.vocabulary + 1))
        lower = (spread - self.word_discounts[np.minimum(spread, 3).astype(int)]) / self.pairs
        lower = np.maximum(lower, 0) + self.spare / (self.vocabulary + 1)

        d = self.discounts
        start_count, *start = (float(x[0]) for x in self._find(
            np.array([START]), np.array([START]), "pairs", "contexts", ("count", "ones", "twos", "more")))
        before = np.append(-1, number[:-1])
        first = context == START
        seen = np.where(first, start_count, count[before])
        held = np.where(first, np.dot(start, d[1:]), (ones * d[1] + twos * d[2] + more * d[3])[before])
        order = np.argsort(context, kind="stable")
        keys = pair(context[order], token[order])
        parts = part_of(context[order], self.parts)
        order = order[np.lexsort((keys, parts))]
        keys, by = pair(context[order], token[order]), context[order]
        (single,) = self._find(keys, by, "pairs", "once", ("",))
        (several,) = self._find(keys, by, "pairs", "several", ("times",))
        pairs = np.empty(len(order))
        pairs[order] = single + several
        kept = pairs - d[np.minimum(pairs, 3).astype(int)]
        chance = np.where(seen > 0, (kept + held * lower[number]) / np.maximum(seen, 1), lower[number])

        def per_row(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows, weights=values, minlength=len(n_tokens))

        return {
            "n_tokens": n_tokens, "n_known": per_row(count[number] > 0).astype(np.int64),
            "base_score": per_row(base[number]), "score": per_row(np.log10(chance)),
        }


def _read(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def count_bigrams(docs: DataFrame, text: str = "text") -> BigramModel:
    """Count ``docs`` into a new :class:`BigramModel` under the shared checkpoint folder."""
    parts = part_count(docs, text)
    shelf = Shelf(work_dir(docs.sparkSession, "language_model", uuid.uuid4().hex))

    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, text):
            held.append(tokens(split_words(text_bytes(batch.column(text), lower=True)))[:2])
            size += len(held[-1][0])
            if size >= BUFFER_TOKENS:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        context, token, count = _count_pairs(*(np.concatenate(x) for x in zip(*held, strict=True)), np.ones(
            sum(len(x) for x, _ in held), np.uint32))
        part = part_of(context, parts)
        cuts = np.append(_runs(part), len(part))
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            at = _runs(context[a:b])
            sizes = np.diff(np.append(at, b - a)).astype(np.uint32)
            rows.append((int(part[a]), context[a:b][at].tobytes(), sizes.tobytes(), token[a:b].tobytes(),
                         count[a:b].astype(np.uint32).tobytes()))
        kinds = [pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays(
            [pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)],
            ["part", "contexts", "sizes", "followers", "counts"])

    def store_pairs(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        context = np.repeat(_read(table, "contexts", np.uint64), _read(table, "sizes", np.uint32))
        context, token, count = _count_pairs(context, _read(table, "followers", np.uint64),
                                             _read(table, "counts", np.uint32).astype(np.int64))
        keys = pair(context, token)
        order = np.argsort(keys)
        once = count[order] == 1
        at = _runs(context)
        sums = {name: np.add.reduceat(values, at, dtype=np.int64) if len(at) else np.zeros(0, np.int64) for name, values in (
            ("count", count), ("ones", count == 1), ("twos", count == 2), ("more", count > 2))}
        shelf.put(f"pairs/{part}", once=keys[order][once], several=keys[order][~once],
                  times=count[order][~once].astype(np.uint32), contexts=context[at], **sums)
        texts = int(count[context == START].sum())
        stats = [texts, int(count.sum()), len(at) - int(texts > 0), len(count), *_levels(count)]
        words, spread = _summed(token, np.ones(len(token), np.uint32))
        into = part_of(words, parts)
        cuts = np.append(_runs(into), len(into))
        rows = [(int(into[a]), words[a:b].tobytes(), spread[a:b].astype(np.uint32).tobytes(), [0] * 8)
                for a, b in zip(cuts[:-1], cuts[1:], strict=True)] + [(part, b"", b"", stats)]
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
        return pa.table([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                        names=["part", "words", "spread", "stats"])

    def store_words(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        words, spread = _summed(_read(table, "words", np.uint64), _read(table, "spread", np.uint32).astype(np.int64))
        shelf.put(f"words/{part}", words=words, spread=spread.astype(np.uint32))
        stats = np.sum(table.column("stats").to_pylist(), axis=0).tolist()
        return pa.table({"stats": pa.array([[*stats, *_levels(spread), int((spread > 2).sum())]], pa.list_(pa.int64()))})

    # every part must exist, also one that no pair falls into
    empty = docs.sparkSession.range(parts).select(
        F.col("id").cast("int").alias("part"), *[F.lit(b"").alias(x) for x in ("contexts", "sizes", "followers", "counts")])
    sums = (
        docs.select(text).mapInArrow(pairs_of, _PAIRS).unionByName(empty)
        .groupBy("part").applyInArrow(store_pairs, _SPREAD)
        .groupBy("part").applyInArrow(store_words, _STATS)
        .select(*[F.col("stats")[i].alias(f"s{i}") for i in range(13)]).groupBy().sum().first()
    )
    texts, total, contexts, pairs, n1, n2, n3, n4, m1, m2, m3, m4, more = (int(x or 0) for x in sums)
    discounts, by_word = _discounts([n1, n2, n3, n4]), _discounts([m1, m2, m3, m4])
    spare = float(np.dot([m1, m2, more], by_word[1:]) / max(pairs, 1))
    return BigramModel(shelf, parts, texts, total, contexts + int(texts > 0), max(pairs, 1), discounts, by_word, spare)


def score_texts(docs: DataFrame, training: Column | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows where ``training`` holds (all if None;
    a null condition counts as false).  ``score`` is the text's log10
    probability, ``base_score`` that of an add-one unigram model.  Null and
    empty texts consist of their end token.  Without training texts both
    scores are 0.  Columns other than ``key`` and ``text`` are ignored.
    """
    model = count_bigrams(docs if training is None else docs.where(training), text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = model.score(batch.column(text))
            found = {"train_tokens": np.full(batch.num_rows, model.total)} | found
            yield pa.RecordBatch.from_arrays([batch.column(key), *map(pa.array, found.values())], [key, *found])

    rows = docs.select(key, text)
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(
        score, f"`{key}` {kind}, train_tokens long, n_tokens long, n_known long, base_score double, score double")
