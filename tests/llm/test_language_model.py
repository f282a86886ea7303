import math
import resource
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from innsight.llm.jobs import language_model_scores
from innsight.llm.language_model import _discounts, score_texts
from innsight.llm.shelf import Shelf
from tests.llm.conftest import docs_of, prose, words


class PlainModel:
    """Interpolated modified Kneser-Ney over pairs of words, with dictionaries."""

    def __init__(self, texts):
        self.pairs = Counter()
        for text in texts:
            found = ["<start>", *words(text), "<end>"]
            self.pairs.update(zip(found, found[1:]))
        self.tokens = Counter()
        self.after = defaultdict(list)
        self.spread = Counter()
        for (a, b), n in self.pairs.items():
            self.tokens[b] += n
            self.after[a].append(n)
            self.spread[b] += 1
        self.d = _discounts([sum(n == k for n in self.pairs.values()) for k in (1, 2, 3, 4)])
        self.e = _discounts([sum(n == k for n in self.spread.values()) for k in (1, 2, 3, 4)])
        self.spare = sum(self.e[min(n, 3)] for n in self.spread.values()) / len(self.pairs)
        self.held = {a: (sum(self.d[min(n, 3)] for n in counts), sum(counts)) for a, counts in self.after.items()}

    def word(self, b):
        n = self.spread[b]
        return max(0, n - self.e[min(n, 3)]) / len(self.pairs) + self.spare / (len(self.tokens) + 1)

    def chance(self, a, b):
        if a not in self.after:
            return self.word(b)
        (held, total), n = self.held[a], self.pairs[a, b]
        return (n - self.d[min(n, 3)] + held * self.word(b)) / total

    def score(self, text):
        found = ["<start>", *words(text), "<end>"]
        return sum(math.log10(self.chance(a, b)) for a, b in zip(found, found[1:]))

    def base(self, text):
        n = sum(self.tokens.values()) + len(self.tokens) + 1
        return sum(math.log10((self.tokens[t] + 1) / n) for t in [*words(text), "<end>"])


def test_scores_equal_a_plain_model(spark, sf_small):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    model = PlainModel(t for i, t in docs if zlib.crc32(str(i).encode()) % 7 != 2)
    for a in ("<start>", "the", "never seen"):
        assert sum(model.chance(a, b) for b in [*model.tokens, "unknown"]) == pytest.approx(1)
    texts = dict(docs)
    better = worse = 0
    for r in language_model_scores(spark, sf_small).collect():
        found = [*words(texts[r.doc_id]), "<end>"]
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2)
        assert (r.n_tokens, r.n_known) == (len(found), sum(t in model.tokens for t in found))
        assert r.train_tokens == sum(model.tokens.values())
        assert r.base_score == pytest.approx(model.base(texts[r.doc_id]), rel=1e-6)
        assert r.score == pytest.approx(model.score(texts[r.doc_id]), rel=1e-6)
        if r.held_out:
            better, worse = better + r.score, worse + r.base_score
    assert better > worse


def test_odd_rows_and_missing_training_texts(spark, odd_docs, no_docs):
    rows = score_texts(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert score_texts(no_docs).count() == 0
    assert all(r.score == 0 == r.base_score for r in score_texts(odd_docs, odd_docs.doc_id < 0).collect())


def test_word_order_matters(spark):
    text = prose(1, 60)
    docs = docs_of(spark, [text] * 4 + [" ".join(reversed(text.split()))])
    score = {r.doc_id: r.score for r in score_texts(docs, docs.doc_id < 4).collect()}
    assert score[0] > score[4] / 2


def test_more_groups_of_arrays_than_files_may_be_open():
    shelf = Shelf(tempfile.mkdtemp(prefix="innsight-shelf-"))
    limits = resource.getrlimit(resource.RLIMIT_NOFILE)
    for n in range(1500):
        shelf.put(f"group/{n}", keys=np.arange(n, dtype=np.uint64), counts=np.array([n], np.uint32))
    resource.setrlimit(resource.RLIMIT_NOFILE, (min(1024, limits[1]), limits[1]))
    try:
        groups = [shelf.get(f"group/{n}") for n in range(1500)]
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, limits)
    assert all(len(g["keys"]) == n == g["counts"][0] and g["keys"].sum() == n * (n - 1) // 2 for n, g in enumerate(groups))
