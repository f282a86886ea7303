"""Finding benchmark items in training texts with BM25 and block-max WAND.

The benchmark is indexed, the texts are the queries: each overlapping passage
of every text retrieves all items whose BM25 score reaches a share of the
score that the item gives itself.  Most passages hold too few of any item's
rarest terms to get there, which numpy finds for a slice of texts at once;
block-max WAND searches the index for the rest.
A match counts once the item's question (by word pairs) and its answer (by
words) are both found again in and around the passage.

Benchmarks of any size are searched in blocks of :data:`BLOCK_ITEMS` items,
each small enough to broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.ranking import broadcast_if_small
from innsight.llm.packing import runs
from innsight.llm.rows import packed, saved, unpacked
from innsight.llm.words import chain, distinct, slices, split_words, text_bytes

BLOCK_ITEMS = 20_000
BROADCAST_TEXTS = 1_000_000
STEP = 64
SCORE = 0.6
OVERLAP = 0.5
K1, B = 1.2, 0.75
POSTINGS = 32
ESSENTIAL = 0.8
MATCHES = "item_id {kind}, score double, word int, question_overlap double, answer_overlap double"


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: the last line or sentence answers; of a single one, its last third."""
    text = text.strip(" \t\n\v\f\r")
    cut = max((m.end() for m in re.finditer(r"[.?!:]\s+|\n+", text)), default=0)
    if not cut:
        words = text.split()
        return " ".join(words[: -(len(words) // 3) or None]), " ".join(words[len(words) - len(words) // 3:])
    return text[:cut], text[cut:]


def _traces(text: str) -> tuple[np.ndarray, np.ndarray]:
    """What to find again: the question's word pairs and the answer's words."""
    question, answer = (split_words(text_bytes(pa.array([x]), lower=True)).hashes for x in split_item(text))
    return distinct(chain(question, min(2, max(1, len(question))))), distinct(chain(answer, 1))


@dataclass
class Index:
    """Postings by term, with weights as a share of each item's own score, and their block maxima."""

    ids: list
    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    essential: np.ndarray
    parts: list[tuple[np.ndarray, np.ndarray]]
    step: int

    @classmethod
    def build(cls, ids: list, texts: list[str]) -> Index:
        words = split_words(text_bytes(pa.array(texts, pa.string()), lower=True))
        order = np.lexsort((words.row, words.hashes))
        hashes, rows = words.hashes[order], words.row[order]
        at = runs(hashes, rows)
        count = np.diff(np.append(at, len(order)))
        hashes, rows = hashes[at], rows[at]
        first = runs(hashes)
        held = np.diff(np.append(first, len(hashes)))
        rarity = np.repeat(np.log(1 + (len(ids) - held + 0.5) / (held + 0.5)), held)
        length = words.counts[rows] / max(words.counts.mean(), 1)
        score = rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * length))
        weights = score / np.bincount(rows, score, len(ids))[rows]
        return cls(
            ids, hashes[first], np.append(first, len(hashes)), rows, weights, np.maximum.reduceat(weights, first),
            cls._rarest(hashes, rows, weights, np.repeat(held, held)),
            [_traces(text) for text in texts], max(STEP, int(words.counts.max())),
        )

    @staticmethod
    def _rarest(hashes: np.ndarray, rows: np.ndarray, weights: np.ndarray, held: np.ndarray) -> np.ndarray:
        """Which postings are among the rarest terms of their item that make up ESSENTIAL of its score."""
        order = np.lexsort((hashes, held, rows))
        sums = np.cumsum(weights[order])
        at = runs(rows[order])
        before = sums - weights[order] - np.repeat((sums - weights[order])[at], np.diff(np.append(at, len(order))))
        chosen = np.zeros(len(order), bool)
        chosen[order] = before < ESSENTIAL
        return chosen

    def _passages(self, block: np.ndarray, term: np.ndarray, joined: np.ndarray, least: float) -> np.ndarray:
        """Passages (two blocks from each on) in which some item's essential terms leave ``least`` within reach."""
        held = self.first[term + 1] - self.first[term]
        # a term is worth expanding only where it is essential to an item
        useful = np.add.reduceat(self.essential.astype(np.int64), self.first[:-1])[term] > 0
        block, term, held = block[useful], term[useful], held[useful]
        posting = np.repeat(self.first[term] - np.cumsum(held) + held, held) + np.arange(held.sum())
        block = np.repeat(block, held)[self.essential[posting]]
        posting = posting[self.essential[posting]]
        earlier = block - 1 >= 0
        earlier &= joined[np.maximum(block - 1, 0)]
        key = np.concatenate([block, block[earlier] - 1]) * len(self.ids) + np.concatenate(
            [self.items[posting], self.items[posting[earlier]]])
        weight = np.concatenate([self.weights[posting], self.weights[posting[earlier]]])
        order = np.argsort(key)
        at = runs(key[order])
        reached = np.add.reduceat(weight[order], at) if len(at) else weight
        key = key[order][at]
        rest = 1 - np.bincount(self.items, self.weights * self.essential, len(self.ids))
        return distinct(key[reached + rest[key % len(self.ids)] >= least - 1e-9] // len(self.ids))

    def search(self, terms: np.ndarray, least: float) -> list[tuple[int, float]]:
        """All items that the terms give a score of ``least`` or more, by block-max WAND."""
        found = []
        lists = [[self.first[t], self.first[t + 1], self.bounds[t]] for t in terms.tolist()]
        while lists:
            lists.sort(key=lambda x: self.items[x[0]])
            bound, pivot = 0.0, -1
            for i, (_, _, most) in enumerate(lists):
                bound += most
                if bound >= least - 1e-9:
                    pivot = i
                    break
            if pivot < 0:
                break
            item = self.items[lists[pivot][0]]
            upto = [x for x in lists if self.items[x[0]] <= item]
            tight, ahead = 0.0, len(self.ids)
            for x in upto:  # the block that would hold the item, in each list
                a = x[0]
                while a < x[1] and self.items[min(a + POSTINGS, x[1]) - 1] < item:
                    a += POSTINGS
                if a < x[1]:
                    tight += self.weights[a: min(a + POSTINGS, x[1])].max()
                    ahead = min(ahead, self.items[min(a + POSTINGS, x[1]) - 1] + 1)
            if tight < least - 1e-9:
                others = [self.items[x[0]] for x in lists if self.items[x[0]] > item]
                target = max(item + 1, min([ahead, *others]))
            else:
                score, target = 0.0, item + 1
                for x in upto:
                    at = x[0] + np.searchsorted(self.items[x[0]: x[1]], item)
                    if at < x[1] and self.items[at] == item:
                        score += self.weights[at]
                if score >= least - 1e-9:
                    found.append((int(item), float(score)))
            for x in upto:
                x[0] += np.searchsorted(self.items[x[0]: x[1]], target)
            lists = [x for x in lists if x[0] < x[1]]
        return found

    def matches(self, texts: pa.Array, score: float, overlap: float) -> list[tuple]:
        """(row, item, score, first word, question overlap, answer overlap), the best passage of each row and item."""
        words = split_words(text_bytes(texts, lower=True))
        if not len(words.hashes) or not len(self.terms):
            return []
        term = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[term] == words.hashes)
        blocks = np.maximum(-(-words.counts // self.step), 1)
        begin = np.cumsum(words.counts) - words.counts
        block_of_row = np.cumsum(blocks) - blocks
        block = block_of_row[words.row[known]] + (known - begin[words.row[known]]) // self.step
        pairs = distinct(block * len(self.terms) + term[known])
        block, term = pairs // len(self.terms), pairs % len(self.terms)
        row = np.repeat(np.arange(len(blocks)), blocks)
        joined = np.append(row[1:] == row[:-1], False)
        best: dict[tuple[int, int], tuple] = {}
        for k in self._passages(block, term, joined, score).tolist():
            a, b = np.searchsorted(block, [k, k + 1 + joined[k]])
            r = int(row[k])
            start = int((k - block_of_row[r]) * self.step)
            for item, value in self.search(distinct(term[a:b]), score):
                if (r, item) in best and best[r, item][2] >= value:
                    continue
                near = words.hashes[begin[r] + max(0, start - self.step):
                                    begin[r] + min(int(words.counts[r]), start + 3 * self.step)]
                there = np.concatenate([chain(near, 2), chain(near, 1)])
                question, answer = (float(np.isin(p, there).mean()) if len(p) else 1.0 for p in self.parts[item])
                if min(question, answer) >= overlap:
                    best[r, item] = (r, item, value, start, question, answer)
        return list(best.values())


def find_items(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    score: float = SCORE, overlap: float = OVERLAP,
) -> DataFrame:
    """One row per document and benchmark item found in it: ``key``, text_key and the match.

    ``benchmark`` has item_id and text.  Items without words are left out,
    repeated items count once, and null or empty texts match nothing.
    ``text_key`` is ``xxhash64(text)``.  Other columns are ignored.
    """
    items = benchmark.where(F.length(F.trim(F.regexp_replace("text", r"[\x09-\x0D]", " "))) > 0).select("item_id", "text").distinct()
    # similar lengths share a block, so one long item doesn't stretch the passages of all
    items = saved(items.withColumn("size", F.length("text")))
    count = items.count()
    blocks = -(-count // BLOCK_ITEMS)
    edges = [] if blocks < 2 else items.approxQuantile("size", [i / blocks for i in range(1, blocks)], 0.001)
    edges = [-1.0, *sorted(set(edges)), float("inf")]
    kind = benchmark.schema["item_id"].dataType.simpleString()
    rows = docs.select(key, F.xxhash64(text).alias("text_key"), text)
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, text_key long, {MATCHES.format(kind=kind)}"
    names = ["item_id", "score", "word", "question_overlap", "answer_overlap"]

    def matcher(index: object):
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                found = index.value.matches(batch.column(text), score, overlap)
                taken = pa.array([m[0] for m in found], pa.int64())
                values = list(zip(*[(index.value.ids[m[1]], *m[2:]) for m in found], strict=True)) or [()] * 5
                kinds = [batch_kind, pa.float64(), pa.int32(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).take(taken), batch.column("text_key").take(taken),
                     *[pa.array(v, k) for v, k in zip(values, kinds, strict=True)]], [key, "text_key", *names])
        return match

    batch_kind = items.select("item_id").limit(0).toArrow().schema.field(0).type
    results = [docs.sparkSession.createDataFrame([], schema)]
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        block = items.where((F.col("size") > low) & (F.col("size") <= high)).orderBy("item_id", "text").toArrow().to_pydict()
        if block["item_id"]:
            index = docs.sparkSession.sparkContext.broadcast(Index.build(block["item_id"], block["text"]))
            results.append(rows.mapInArrow(matcher(index), schema))
    return reduce(DataFrame.unionByName, results)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; null and empty texts stay."""
    found = broadcast_if_small(saved(find_items(docs, benchmark).select("text_key").distinct()), BROADCAST_TEXTS)
    rows = packed(docs, "text")
    kept = rows.join(found, F.xxhash64("text") == F.col("text_key"), "left_anti")
    return kept.select(*unpacked(kept, docs, "text"))
