"""Jobs over a folder of text tables: each reads what it needs and runs one operator on all of it."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.ranking import broadcast_if_small
from innsight.llm.decontamination import find_items
from innsight.llm.language_model import score_texts
from innsight.llm.line_rules import clean_lines
from innsight.llm.line_templates import drop_recurring_lines
from innsight.llm.minhash_groups import minhash_groups
from innsight.llm.near_copies import near_copy_groups
from innsight.llm.page_text import extract_pages
from innsight.llm.rows import in_fold, saved
from innsight.llm.secret_scan import find_secrets
from innsight.llm.site_quality import site_quality
from innsight.llm.source_mix import mix_plan
from innsight.llm.toxicity import score_toxicity
from innsight.llm.vector_codes import compress_vectors
from innsight.llm.whitening import whiten
from innsight.sources.tables import table_path

BROADCAST_LABELS = 100_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for measuring accuracy."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 5, 0)
    scored = score_toxicity(docs, _table(spark, data_dir, "labels"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the pattern matches."""
    found = find_secrets(_table(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_plan(docs).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def recurring_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines and sentences whose template recurs across documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "dropped_lines", "text")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    found = find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.drop("text_key")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copy_groups(_table(spark, data_dir, "documents")).drop("text_group", "text_key")


def minhash_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are 85 % alike, found by MinHash, and the one of each that is kept."""
    return minhash_groups(_table(spark, data_dir, "documents").select("doc_id", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model that a seventh of them didn't train."""
    held_out = in_fold("doc_id", 7, 2)
    scores = score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; its source stands for the host, its language for the path."""
    docs = _table(spark, data_dir, "documents")
    return site_quality(docs, _table(spark, data_dir, "labels"), F.col("source"), F.col("lang"), ~in_fold("doc_id", 5, 0))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-rule counts and verdict of every document."""
    return clean_lines(_table(spark, data_dir, "documents")).drop("clean_text")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the sixteen strongest components, scaled to variance 1.

    A deviation over 64 bits is null.
    """
    white = whiten(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return white.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte code of every embedding, with its error and that of its label, and a digest of the codebooks."""
    codes = compress_vectors(_table(spark, data_dir, "embeddings"))
    errors = codes.rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    errors = broadcast_if_small(saved(errors.withColumnRenamed("label", "of")), BROADCAST_LABELS)
    digest = hashlib.sha256(",".join(map(str, codes.codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.rows.join(errors, F.col("label").eqNullSafe(F.col("of")), "left").select(
        F.col("key").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
