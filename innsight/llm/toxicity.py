"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the bag of its character n-grams (with ``<`` and ``>`` at its
ends), each an embedding in a hashed table, so a misspelling that was never
seen still shares most of its vectors with the word it hides.  A passage of
:data:`PASSAGE` words is the average of its words; a two-class softmax scores
it, and a text scores as its worst passage, so a few insults in a long text
aren't averaged away.

Embeddings and softmax are trained together in numpy on a bounded sample of
labelled texts.  Because a label belongs to a text and not to a passage,
training repeats two steps: find each text's worst passage with the present
model, then fit the model to those passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from innsight.llm.words import Text, Words, distinct, mix, slices, split_words, text_bytes

PASSAGE = 24
SAMPLE_PER_CLASS = 1500
SAMPLE_CHARS = 20_000
BUCKETS = 1 << 18
DIMENSIONS = 8
SIZES = (3, 4, 5)
DECAY = 0.003


@dataclass
class SubwordModel:
    """What scoring needs: per n-gram bucket the class margin of its embedding, and the bias."""

    margin: np.ndarray
    bias: float


def _subwords(text: Text, words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character n-grams of the chosen words, and how many each word has."""
    lengths = np.diff(np.append(words.start, len(text.data)))[chosen] + 1
    total = int(lengths.sum()) + len(chosen)
    first = np.cumsum(lengths + 1) - lengths - 1
    owner = np.repeat(np.arange(len(chosen)), lengths + 1)
    place = np.arange(total) - first[owner]
    source = np.clip(words.start[chosen][owner] + place - 1, 0, max(0, len(text.data) - 1))
    letters = np.where(place == 0, 60, text.data[source]).astype(np.uint64)
    # what follows the word (white space or the next text) becomes its closing mark
    end = (place > 0) & np.isin(letters, [9, 10, 11, 12, 13, 32]) | (place == lengths[owner])
    letters[end] = 62
    closed = np.cumsum(end)
    before = closed - end
    live = before == before[first][owner]
    letters, owner = letters[live], owner[live]
    buckets, owners = [], []
    for size in SIZES:
        if len(letters) < size:
            continue
        code = np.full(len(letters) - size + 1, size, np.uint64)
        for i in range(size):
            code = code * np.uint64(1_000_003) + letters[i: i + len(code)]
        inside = owner[: len(code)] == owner[size - 1:]
        buckets.append((mix(code[inside]) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(owner[: len(code)][inside])
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(len(chosen), np.int64)
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(buckets)[order], np.bincount(owners, minlength=len(chosen))


def _word_means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean of each word's n-gram values; a word always has at least one n-gram."""
    return np.add.reduceat(values, np.cumsum(counts) - counts, axis=0) / counts.reshape(-1, *[1] * (values.ndim - 1))


def _vocabulary(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place of each distinct word, each place's word number, and whether it's new to its passage."""
    order = np.argsort(words.hashes, kind="stable")
    same = words.hashes[order][1:] == words.hashes[order][:-1]
    near = same & (np.diff(order) < PASSAGE) & (words.row[order][1:] == words.row[order][:-1])
    ids, fresh = np.empty(len(order), np.int64), np.ones(len(order), bool)
    new = np.concatenate([[True], ~same])[: len(order)]
    ids[order] = np.cumsum(new) - 1
    fresh[order[1:][near]] = False
    return order[new], ids, fresh


def _worst_passages(scores: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row with words, the highest passage mean of its word scores, and that passage's first word.

    Each word starts a passage that ends with the row.  The mean is taken
    over PASSAGE words even where the row has fewer.  Callers give 0 to a word
    that repeats within PASSAGE words, so repetition alone adds nothing.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    last = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(scores))
    means = (sums[np.minimum(at + PASSAGE, last)] - sums[at]) / PASSAGE
    full = np.flatnonzero(counts)
    first = (np.cumsum(counts) - counts)[full]
    best = np.maximum.reduceat(means, first) if len(first) else means
    where = np.flatnonzero(means == np.repeat(best, counts[full]))
    return best, where[np.searchsorted(where, first)] if len(first) else where


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 8, steps: int = 20, seed: int = 7) -> SubwordModel:
    """Fit embeddings and softmax to labelled texts; without both classes every text scores their share."""
    toxic = np.asarray(toxic, bool)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if toxic.all() or not toxic.any():
        return SubwordModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    text = text_bytes(texts, lower=True)
    words = split_words(text)
    chosen, ids, fresh = _vocabulary(words)
    buckets, sizes = _subwords(text, words, chosen)
    first = np.cumsum(sizes) - sizes

    # before the first fit, a word scores by how surely toxic texts hold it more often than others
    pairs = distinct(ids.astype(np.int64) * text.rows + words.row)
    held, row = pairs // text.rows, pairs % text.rows
    bad = np.bincount(held[toxic[row]], minlength=len(chosen)) / toxic.sum()
    good = np.bincount(held[~toxic[row]], minlength=len(chosen)) / (~toxic).sum()
    rate = np.bincount(held, minlength=len(chosen)) / len(toxic)
    spread = np.sqrt(rate * (1 / toxic.sum() + 1 / (~toxic).sum()))
    word_scores = np.maximum(0, (bad - good) / spread - 3)

    random = np.random.default_rng(seed)
    table = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = random.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    pace = [np.zeros_like(table), np.zeros_like(weights), np.zeros_like(bias)]
    labels = np.stack([~toxic, toxic], 1)[words.counts > 0].astype(float)
    for _ in range(rounds):
        _, at = _worst_passages(word_scores[ids] * fresh, words.counts)
        spans = np.minimum(at + PASSAGE, np.cumsum(words.counts)[words.counts > 0]) - at
        passage = np.repeat(np.arange(len(at)), spans)
        members = np.repeat(at - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        used, place = np.unique(ids[members], return_inverse=True)
        counted = fresh[members][:, None] / PASSAGE
        grams = sizes[used]
        flat = buckets[np.repeat(first[used] - np.cumsum(grams) + grams, grams) + np.arange(grams.sum())]
        touched, flat = np.unique(flat, return_inverse=True)
        starts = np.cumsum(spans) - spans
        for _ in range(steps):
            vectors = _word_means(table[touched][flat], grams)
            hidden = np.add.reduceat(vectors[place] * counted, starts, axis=0)
            logits = hidden @ weights + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - labels) / len(labels)
            back = (error @ weights.T)[passage] * counted
            by_word = np.stack([np.bincount(place, b, len(used)) for b in back.T], 1) / grams[:, None]
            by_gram = np.repeat(by_word, grams, axis=0)
            grads = [np.stack([np.bincount(flat, g, len(touched)) for g in by_gram.T], 1), hidden.T @ error, error.sum(0)]
            # one step length for a whole array: n-grams of a single text move little, those of many texts far
            for value, grad, speed, rows, rate in zip(
                (table, weights, bias), grads, pace, (touched, slice(None), slice(None)), (30.0, 0.1, 0.1), strict=True
            ):
                speed[rows] = 0.8 * speed[rows] + 0.2 * grad / (np.abs(grad).max() + 1e-12)
                value[rows] -= rate * speed[rows] + DECAY * value[rows]
        word_scores = _word_means((table @ (weights[:, 1] - weights[:, 0]))[buckets], sizes)
    # passages were chosen while the model still moved: fit scale and bias anew to the final worst passages
    worst, _ = _worst_passages(word_scores[ids] * fresh, words.counts)
    scale, shift = _logistic(worst, labels[:, 1])
    return SubwordModel(table @ (weights[:, 1] - weights[:, 0]) * scale, shift)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic fit (Newton steps with a little shrinkage)."""
    unit = x.std() + 1e-9
    design, fit = np.stack([x / unit, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * fit
        fit += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
    return float(fit[0] / unit), float(fit[1])


def score(texts: pa.Array, model: SubwordModel) -> np.ndarray:
    """Probability that each text is toxic; a text without words gets the bias alone."""
    text = text_bytes(texts, lower=True)
    words = split_words(text)
    logits = np.full(text.rows, model.bias)
    if len(words.hashes):
        chosen, ids, fresh = _vocabulary(words)
        buckets, sizes = _subwords(text, words, chosen)
        best, _ = _worst_passages(_word_means(model.margin[buckets], sizes)[ids] * fresh, words.counts)
        logits[words.counts > 0] += best
    return 1 / (1 + np.exp(-logits))


def labelled_sample(docs: DataFrame, labels: DataFrame, allowed: Column, label: str = "toxic") -> pa.Table:
    """At most SAMPLE_PER_CLASS texts of each class, chosen by hash, none over SAMPLE_CHARS characters.

    ``allowed`` filters label rows.  An id that is labelled twice counts as
    toxic if either label says so; rows without an id or label are left out.
    """
    marks = (
        labels.where(allowed & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
    )
    picked = [
        marks.where(F.col("_label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        for value in (0, 1)
    ]
    texts = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
    chosen = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")  # 2 * SAMPLE_PER_CLASS ids
    once = chosen.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("_label").alias("_label"))
    return once.orderBy("doc_id").toArrow()


def score_toxicity(docs: DataFrame, labels: DataFrame, allowed: Column | None = None) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, higher for likelier toxic texts.

    ``labels`` (doc_id, toxic) is learnt from where ``allowed`` holds.  Every
    row is scored, whole, from its text alone; null and empty texts get the
    model's bias.  Without labels of both classes all texts score the same.
    A column ``toxicity`` that ``docs`` already has is replaced.
    """
    sample = labelled_sample(docs, labels, F.lit(True) if allowed is None else allowed)
    model = docs.sparkSession.sparkContext.broadcast(
        train(sample["text"].combine_chunks(), sample["_label"].to_numpy())
    )  # BUCKETS floats, whatever the data's size
    kept = docs.drop("toxicity")

    def add_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score(batch.column("text"), model.value))], [*batch.schema.names, "toxicity"]
            )

    return kept.mapInArrow(add_score, StructType([*kept.schema.fields]).add("toxicity", DoubleType()))
