"""Typed scans of the lodging tables.

Parquet is the default store.  Every scan carries an explicit schema, so
column pruning and filter pushdown reach the files and no job pays for
schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from innsight import schemas


def read_table(spark: SparkSession, source: str | list[str], schema: T.StructType) -> DataFrame:
    """Scan Parquet files or folders with a declared schema."""
    paths = [source] if isinstance(source, str) else list(source)
    return spark.read.schema(schema).parquet(*paths)


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives inside a folder of one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the six lodging tables from ``data_dir`` with its schema."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


class Tables:
    """Lazy accessors for the tables in one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return load_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
