"""Held-out accuracy of the two learnt scores, and their results on odd rows."""

import os

from innsight.llm.jobs import quality_scores, toxicity_scores
from innsight.llm.rows import in_fold
from innsight.llm.site_quality import site_quality
from innsight.llm.toxicity import score_toxicity
from tests.conftest import data_root
from tests.llm.conftest import docs_of, prose


def ranking(scores, labels):
    """Chance that a row with label 1 scores above one with label 0."""
    good, bad = ([s for s, y in zip(scores, labels) if y == v] for v in (1, 0))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def held_out(spark, job, label):
    folder = os.path.join(data_root(), "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(in_fold("doc_id", 5, 0))
    return job(spark, folder).join(labels, "doc_id").where(f"{label} is not null").collect()


def test_toxicity_of_held_out_documents(spark):
    rows = held_out(spark, toxicity_scores, "toxic")
    assert ranking([r.score for r in rows], [r.toxic for r in rows]) > 0.9
    assert sum(r.predicted == r.toxic for r in rows) > 0.9 * len(rows)
    assert all(r.held_out and 0 <= r.score <= 1 for r in rows)


def test_unseen_misspellings_share_their_subwords(spark):
    # invented insults, none of them a real word
    bad = ["grobblefink", "snarvlewort", "plungdribber"]
    texts = [f"{prose(i, 12)} {bad[i % 3] if i % 2 else prose(500 + i, 1)} {prose(900 + i, 12)}" for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    asked = [f"{prose(2000, 9)} grobblefinkk {prose(2001, 9)}", f"{prose(2000, 9)} snarvllewort {prose(2001, 9)}", prose(2002, 19)]
    found = {r.doc_id: r.toxicity for r in score_toxicity(docs_of(spark, texts + asked), labels).collect()}
    assert min(found[400], found[401]) > 0.5 > found[402]


def test_quality_of_held_out_documents(spark):
    rows = held_out(spark, quality_scores, "quality")
    assert ranking([r.score for r in rows], [r.quality for r in rows]) > 0.8


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 1, 0), (4, 0, 1), (6, 0, 1), (7, None, None), (None, 1, 1)],
                                   "doc_id long, toxic int, quality int")
    for marks in (labels, labels.limit(0)):
        for docs in (odd_docs, no_docs):
            scored = score_toxicity(docs, marks)
            assert scored.where("toxicity between 0 and 1").count() == docs.count()
            judged = site_quality(docs, marks, docs.source, docs.score)
            assert judged.where("score between 0 and 1").count() == docs.count()
