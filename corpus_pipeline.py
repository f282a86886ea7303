"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept, and writes what it
keeps as a Parquet table in the shared folder; :func:`run` chains them.
Besides the documents, a stage may read other tables of the same folder.

Every stage takes any further columns, whatever their names, and returns them
unchanged.  Null and empty texts aren't toxic, hold no lines, copies or
benchmark items, and stay until the mix, which gives texts without words no
copies.  Of rows with the same text one stays, that with the least doc_id (a
null one last); an empty table gives an empty one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.decontamination import drop_contaminated
from innsight.llm.line_templates import drop_recurring_lines
from innsight.llm.near_copies import keep_one_of_each_group
from innsight.llm.rows import packed, unpacked
from innsight.llm.source_mix import mix_documents
from innsight.llm.toxicity import score_toxicity
from innsight.session import work_dir
from innsight.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    kept = score_toxicity(packed(docs, "doc_id", "text"), labels).where("toxicity < 0.5")
    return kept.select(*unpacked(kept, docs, "doc_id", "text"))


def remove_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines and sentences whose template recurs in otherwise unlike documents."""
    cleaned = drop_recurring_lines(packed(docs, "doc_id", "text"))
    columns = unpacked(cleaned, docs, "doc_id", "text")
    if "n_chars" in docs.columns:
        at, kind = docs.columns.index("n_chars"), docs.schema["n_chars"].dataType
        columns[at] = F.when(F.col("dropped_lines") > 0, F.length("text").cast(kind)).otherwise(columns[at]).alias("n_chars")
    return cleaned.select(*columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: documents repeated or thinned until their sources meet their target weights."""
    return mix_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_recurring_lines),
    ("near copies", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_dir(spark, "corpus_pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
