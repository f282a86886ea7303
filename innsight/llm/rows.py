"""Small DataFrame helpers that several text operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.session import ensure_checkpoint_dir, work_dir

PART_BYTES = 16 << 20


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's text leaves ``fold`` modulo ``folds`` (a null id counts as an empty text)."""
    text = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds == fold


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there, so it is computed once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def part_count(df: DataFrame, text: str = "text", part_bytes: int = PART_BYTES) -> int:
    """Partitions that give each about ``part_bytes`` of text, and never fewer than the session's."""
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // part_bytes))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new Parquet table in the shared folder: like :func:`saved`, but compact for many narrow rows."""
    path = work_dir(df.sparkSession, name, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs``, and all others as the fields 0, 1, ... of one struct ``rest``.

    An operator that adds columns of its own then can't clash with theirs.
    """
    rest = [F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(docs.columns) if c not in columns]
    return docs.select(*columns, F.struct(F.lit(True).alias("row"), *rest).alias("rest"))


def unpacked(df: DataFrame, docs: DataFrame, *columns: str) -> list[Column]:
    """The columns of ``docs``, with their names and order, from what became of its :func:`packed` rows."""
    return [df[c] if c in columns else df["rest"][str(i)].alias(c) for i, c in enumerate(docs.columns)]
