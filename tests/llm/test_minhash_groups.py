import random

import numpy as np
import pyarrow as pa
import pytest

from innsight.llm.jobs import minhash_copies
from innsight.llm.minhash_groups import BANDS, ROWS, _lenders, minhash_groups, sketches
from innsight.llm.shingle_sets import shingle_sets
from tests.llm.conftest import docs_of, prose
from tests.llm.test_near_copies import plain_groups


def check(docs, found):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = found.collect()
    assert sorted(map(str, plain_groups(rows, 85).elements())) == sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_groups_equal_a_comparison_of_all_pairs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    check(spark.read.parquet(f"{folder}/documents.parquet"), minhash_copies(spark, folder))


def test_odd_rows(spark, odd_docs, no_docs):
    check(odd_docs, minhash_groups(odd_docs))
    assert minhash_groups(no_docs).count() == 0


def test_edits_around_the_threshold(spark):
    """Each family has one text and many copies with a few words changed, none to many of them too few for a link."""
    pick, texts = random.Random(8), []
    for size in (5, 8, 13, 40, 150, 420, 1300):
        base = prose(size, size).split()
        for i in range(24):
            text = list(base)
            for _ in range(pick.randint(0, max(1, size // 40))):
                text[pick.randrange(size)] = prose(pick.random(), 1)
            texts.append(" ".join(text[: size - i % 3]))
    pick.shuffle(texts)
    check(docs_of(spark, texts), minhash_groups(docs_of(spark, texts)))


def test_sketches_agree_as_often_as_sets_are_alike():
    pick = random.Random(2)
    for size in (7, 60, 900):
        text = prose(size, size + 4).split()
        agreed, alike = [], []
        for i in range(40):
            other = [*text[: size - size // 9], *prose(i + 0.5, size // 9 + pick.randint(0, 2)).split()]
            hashes, ends = shingle_sets(pa.array([" ".join(text), " ".join(other)]), 5)
            a, b = sketches(hashes, ends, _lenders(BANDS * ROWS))
            x, y = set(hashes[: ends[1]].tolist()), set(hashes[ends[1]:].tolist())
            agreed.append((a == b).mean())
            alike.append(len(x & y) / len(x | y))
        assert abs(np.mean(agreed) - np.mean(alike)) < 0.05
