import corpus_pipeline
from corpus_pipeline import STAGES
from tests.llm.conftest import prose


def test_stages_keep_columns_and_the_run_ends_in_a_mix(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    mixed = corpus_pipeline.run(spark, sf_small)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} <= {r.doc_id for r in docs.collect()}
    assert mixed.count() > 0


def test_stages_take_odd_and_missing_rows(spark, odd_docs, sf_small):
    docs = odd_docs.select("doc_id", "text", "source", "score")
    for _, stage in STAGES:
        assert stage(spark, docs, sf_small).columns == docs.columns
        assert stage(spark, docs.limit(0), sf_small).count() == 0


def test_columns_with_the_names_of_an_operator_keep_their_values(spark, sf_small):
    names = ["toxicity", "dropped_lines", "_left", "_spans", "_text_key", "_row", "_once", "_found", "rest", "row", "meta.url", "0"]
    texts = [prose(1, 60), prose(1, 60) + " end", prose(2, 60), None, "", prose(3, 7)]
    rows = [(i, t, "web", *[f"{name} {i}" for name in names]) for i, t in enumerate(texts)]
    schema = ", ".join(["doc_id long, text string, source string", *[f"`{name}` string" for name in names]])
    docs = spark.createDataFrame(rows, schema)
    for _, stage in STAGES:
        found = stage(spark, docs, sf_small)
        assert found.columns == docs.columns
        kept = found.collect()
        assert kept and all(tuple(r)[3:] == rows[r[0]][3:] for r in kept)
