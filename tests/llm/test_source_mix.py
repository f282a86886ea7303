from collections import Counter, defaultdict

import pytest

from innsight.llm.jobs import source_mix
from innsight.llm.source_mix import mix_documents, mix_plan
from tests.llm.conftest import WORD


def plain_targets(sizes):
    """Targets by source: full sources give their excess to the rest until none is over."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        shares = sum(weight[s] for s in sizes if s not in full)
        target = {s: 2.0 * sizes[s] if s in full else left * weight[s] / shares for s in sizes}
        over = {s for s in sizes if target[s] > 2 * sizes[s]}
        if not over:
            return target
        full |= over


def test_sources_meet_their_targets(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
        sizes = defaultdict(int)
        for r in docs:
            sizes[r.source] += len(WORD.findall(r.text or ""))
        targets = plain_targets(sizes)
        rows = source_mix(spark, folder).collect()
        assert Counter((r.doc_id, r.size) for r in rows) == Counter((r.doc_id, len(WORD.findall(r.text or ""))) for r in docs)
        assert {(r.source_size, round(r.target, 3)) for r in rows} == {(sizes[s], round(targets[s], 3)) for s in sizes}
        assert all(0 <= r.taken <= 2 * r.size for r in rows)
        assert sorted(rows, key=str) == sorted(source_mix(spark, folder).collect(), key=str)


def test_taken_words_come_near_the_target_in_a_hot_source(spark):
    rows = [(i, "word " * (1 + i * i % 400), "hot" if i % 3 else f"s{i % 7}") for i in range(3000)]
    taken, target = defaultdict(int), {}
    for r in mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        taken[r.doc.source] += r.copies * r.size
        target[r.doc.source] = r.target
    for source, words in taken.items():
        assert words == pytest.approx(target[source], rel=0.05)


def test_documents_come_out_whole_with_clashing_columns(spark, odd_docs, no_docs):
    mixed = mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert {str(r) for r in mixed.collect()} <= {str(r) for r in odd_docs.collect()}
    assert mix_documents(no_docs).count() == 0
