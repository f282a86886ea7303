"""Stream sources, per-batch sinks and readers of their results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from innsight.sources.sinks import append_batch, list_committed


def table_stream(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``.

    Files named ``<name>.parquet`` or ``<name>-*.parquet`` are picked up as
    they appear; each trigger takes at most ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_writer(out_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``out_dir/batch_id=<id>`` once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        append_batch(rows, out_dir, f"{batch_id:012d}", skip_empty=False)

    return write


def run_until_caught_up(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append") -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_all_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Every committed batch of ``out_dir``, with its ``batch_id``."""
    dirs = list_committed(spark, out_dir)
    if not dirs:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    return (
        spark.read.schema(schema).option("basePath", out_dir).parquet(*dirs)
        .withColumn("batch_id", F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=(\d+)", 1).cast("long"))
    )


def latest_batch(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The rows of the last committed batch, for outputs that each batch writes whole; None before the first."""
    dirs = list_committed(spark, out_dir)
    return spark.read.parquet(max(dirs)) if dirs else None


def latest_by_key(spark: SparkSession, out_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The most recent row per key across update-mode batches."""
    rows = read_all_batches(spark, out_dir, schema)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")
