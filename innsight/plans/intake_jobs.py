"""Intake jobs: typed reads, validation, clean and quarantine tables, keyed merges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight import schemas
from innsight.functions.stays import one_per_code
from innsight.operators import intake
from innsight.plans.batch_jobs import delivery, store_dir
from innsight.sources.sinks import append_batch, read_batches, write_once
from innsight.sources.tables import Tables


def _split(df: DataFrame, is_clean, clean_path: str, quarantine_path: str, tidy=lambda rows: rows) -> DataFrame:
    """Write clean and quarantined rows once each, as ``tidy`` leaves them; return both read back."""
    spark = df.sparkSession
    write_once(tidy(df.where(is_clean)), clean_path)
    write_once(tidy(df.where(~is_clean)), quarantine_path)
    return spark.read.parquet(clean_path).unionByName(spark.read.parquet(quarantine_path))


def rooms_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rooms with ``valid``; valid rows form the rooms table, the rest a quarantine."""
    base = f"{store_dir(spark, data_dir)}/intake/rooms/{delivery(spark, data_dir, "rooms")}"
    flagged = intake.flag_rooms(Tables(spark, data_dir).rooms)
    return _split(flagged, F.col("valid"), f"{base}/clean", f"{base}/quarantine")


def reservations_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reservation code with its problem; clean and quarantined tables.

    Copies have the same problem, so each table drops its own: the few rows
    in quarantine don't take all others through a second shuffle.
    """
    base = f"{store_dir(spark, data_dir)}/intake/reservations/{delivery(spark, data_dir, "rooms", "reservations")}"
    t = Tables(spark, data_dir)
    flagged = intake.flag_reservations(t.reservations, t.rooms)
    return _split(flagged, F.col("problem").isNull(), f"{base}/clean", f"{base}/quarantine", one_per_code)


def requests_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with the reason they cannot be served; valid ones and a quarantine."""
    base = f"{store_dir(spark, data_dir)}/intake/requests/{delivery(spark, data_dir, "rooms", "requests")}"
    t = Tables(spark, data_dir)
    flagged = intake.flag_requests(t.requests, t.rooms)
    return _split(flagged, F.col("problem").isNull(), f"{base}/clean", f"{base}/quarantine")


def merge_by_key(rows: DataFrame, target_dir: str, key: str = "code") -> DataFrame:
    """Insert the new keys of ``rows`` into a keyed table; known keys stay unchanged.

    The table is the union of its committed batches.  A merge that brings
    no new key writes nothing, so merging the same delivery again is a no-op.
    """
    spark = rows.sparkSession
    target = read_batches(spark, target_dir, rows.schema)
    append_batch(intake.new_keys(rows, target, key), target_dir, uuid.uuid4().hex)
    return read_batches(spark, target_dir, rows.schema)


def reservations_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered reservations into a table keyed by code, twice."""
    target = f"{store_dir(spark, data_dir)}/keyed/reservations"
    rows = Tables(spark, data_dir).reservations.select(*schemas.RESERVATION_COLUMNS)
    merge_by_key(rows, target)
    return merge_by_key(rows, target)
