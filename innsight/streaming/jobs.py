"""Streaming jobs.

Each ``run_*`` function takes the folder the stream reads, the static
tables it needs and an output folder (holding the sink and the checkpoint),
processes everything available, and returns the current result table.
Restarting with the same output folder resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight import schemas
from innsight.functions.stays import month_starts, nights_in_range
from innsight.operators import availability, intake, occupancy, revenue, search
from innsight.schemas import RESERVATION_COLUMNS, ROOM_COLUMNS
from innsight.sources.sinks import append_batch
from innsight.streaming.io import batch_writer, latest_batch, latest_by_key, read_all_batches, run_until_caught_up, table_stream

FLAGGED = T.StructType([*schemas.RESERVATIONS.fields, T.StructField("problem", T.StringType())])


def run_reservations_intake(
    spark: SparkSession, source: str, rooms: DataFrame, out: str, max_files: int | None = None
) -> DataFrame:
    """Stream reservation rows into clean and quarantine tables, each code once.

    Codes already seen in any earlier batch are dropped by a streaming
    de-duplication whose state is checkpointed, so a repeat arriving later
    adds nothing and a restart neither loses nor repeats rows.
    """
    stream = table_stream(spark, source, "reservations", schemas.RESERVATIONS, max_files).dropDuplicates(["code"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = intake.flag_reservations(batch, rooms).persist()
        name = f"{batch_id:012d}"
        append_batch(flagged.where(F.col("problem").isNull()), f"{out}/clean", name, skip_empty=False)
        append_batch(flagged.where(F.col("problem").isNotNull()), f"{out}/quarantine", name, skip_empty=False)
        flagged.unpersist()

    run_until_caught_up(stream, f"{out}/_checkpoint", handle)
    clean = read_all_batches(spark, f"{out}/clean", FLAGGED)
    quarantine = read_all_batches(spark, f"{out}/quarantine", FLAGGED)
    return clean.unionByName(quarantine).drop("batch_id")


def run_room_offers(
    spark: SparkSession, source: str, rooms: DataFrame, reservations: DataFrame, out: str, max_files: int | None = None
) -> DataFrame:
    """Answer streamed booking requests with their offer lists.

    A request's offers depend only on the request and the static tables,
    so each micro-batch is answered on its own; a redelivered request id is
    dropped by a checkpointed de-duplication, so it is answered once.
    """
    stream = table_stream(spark, source, "requests", schemas.REQUESTS, max_files).dropDuplicates(["request_id"])
    handler = batch_writer(f"{out}/offers", lambda b: availability.room_offers(b, rooms, reservations))
    run_until_caught_up(stream, f"{out}/_checkpoint", handler)
    offer_schema = T.StructType(
        [T.StructField("request_id", T.LongType()), T.StructField("option_no", T.IntegerType()),
         T.StructField("match_kind", T.StringType()), *schemas.ROOMS.fields]
    )
    return read_all_batches(spark, f"{out}/offers", offer_schema).drop("batch_id")


def run_reservation_search(
    spark: SparkSession, source: str, reservations: DataFrame, rooms: DataFrame, out: str, max_files: int | None = None
) -> DataFrame:
    """Serve streamed searches against the stored reservations."""
    stream = table_stream(spark, source, "searches", schemas.SEARCHES, max_files).dropDuplicates(["search_id"])
    handler = batch_writer(f"{out}/hits", lambda b: search.search_reservations(b, reservations, rooms))
    run_until_caught_up(stream, f"{out}/_checkpoint", handler)
    hit_schema = T.StructType(
        [T.StructField("search_id", T.LongType()), *schemas.RESERVATIONS.fields, T.StructField("room_name", T.StringType())]
    )
    return read_all_batches(spark, f"{out}/hits", hit_schema).drop("batch_id")


def run_cancellations_apply(
    spark: SparkSession, source: str, reservations: DataFrame, out: str, max_files: int | None = None
) -> DataFrame:
    """Delete confirmed codes from a keyed reservations table as answers stream in.

    Each batch appends the codes it deletes to the table's deletion log
    (merge-on-read); the current table is the stored rows without logged
    codes.  The result does not depend on arrival order.
    """
    stream = table_stream(spark, source, "cancellations", schemas.CANCELLATIONS, max_files)

    def confirmed(batch: DataFrame) -> DataFrame:
        yes = F.col("code").isNotNull() & (F.lower("confirm") == "yes")
        return batch.where(yes).select("code").distinct()

    run_until_caught_up(stream, f"{out}/_checkpoint", batch_writer(f"{out}/deleted", confirmed))
    deleted = read_all_batches(spark, f"{out}/deleted", T.StructType([T.StructField("code", T.LongType())]))
    return reservations.select(*RESERVATION_COLUMNS).join(deleted.select("code").distinct(), "code", "left_anti")


def run_request_counts_hourly(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Requests and guests per hour of submission, updated as requests stream in.

    No watermark: a row arriving days late still updates its hour (the
    state is one row per hour, so it stays small).
    """
    stream = table_stream(spark, source, "requests", schemas.REQUESTS, max_files).dropDuplicates(["request_id"])
    guests = F.coalesce("adults", F.lit(0)) + F.coalesce("kids", F.lit(0))
    counts = stream.groupBy(F.window("submitted_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(guests).cast("long").alias("guests")
    ).select(F.col("w.start").alias("window_start"), "requests", "guests")
    run_until_caught_up(counts, f"{out}/_checkpoint", batch_writer(f"{out}/updates"), output_mode="update")
    schema = T.StructType(
        [T.StructField("window_start", T.TimestampType()), T.StructField("requests", T.LongType()),
         T.StructField("guests", T.LongType())]
    )
    return latest_by_key(spark, f"{out}/updates", schema, ["window_start"])


def run_room_overview(
    spark: SparkSession, source: str, rooms: DataFrame, out: str,
    as_of: dt.date = occupancy.AS_OF, window_days: int = occupancy.WINDOW_DAYS, max_files: int | None = None,
) -> DataFrame:
    """Keep the room overview current as reservation rows stream in.

    Codes are de-duplicated across the whole stream.  The checkpointed state
    holds one row of totals per room; each batch publishes the overview from
    these totals alone, so its cost follows the rooms and the new rows, not
    the batches before it.  Returns the last published overview.
    """
    lo = as_of - dt.timedelta(days=window_days)
    stays = (
        table_stream(spark, source, "reservations", schemas.RESERVATIONS, max_files)
        .where(F.col("check_in").isNotNull() & F.col("check_out").isNotNull())
        .select("code", "room_code", "check_in", "check_out")
        .dropDuplicates(["code"])
    )
    recent = F.col("check_out") > F.lit(lo)
    done = F.col("check_out") <= F.lit(as_of)
    days = F.datediff(F.least("check_out", F.lit(as_of)), F.greatest("check_in", F.lit(lo)))
    totals = stays.groupBy("room_code").agg(
        F.sum(F.when(recent, days)).cast("long").alias("occupied_days"),
        F.sum(F.when(recent, 1)).cast("long").alias("any_occ"),
        F.min(F.when(~done, F.col("check_in"))).alias("next_in"),
        F.max(F.when(done, F.col("check_out"))).alias("last_out"),
        F.max(F.when(done, F.col("check_in"))).alias("last_in"),
    )

    publish = batch_writer(f"{out}/overview", lambda state: _overview(rooms, state, as_of, window_days))
    run_until_caught_up(totals, f"{out}/_checkpoint", publish, output_mode="complete")
    published = latest_batch(spark, f"{out}/overview")
    if published is None:
        published = _overview(rooms, spark.createDataFrame([], totals.schema), as_of, window_days)
    return published.orderBy(F.desc("popularity_score"), "room_code")


def _overview(rooms: DataFrame, state: DataFrame, as_of: dt.date, window_days: int) -> DataFrame:
    return (
        rooms.select(*ROOM_COLUMNS)
        .join(state, "room_code", "left")
        .select(
            *ROOM_COLUMNS,
            occupancy.popularity(F.col("occupied_days"), window_days).alias("popularity_score"),
            F.coalesce("next_in", F.lit(as_of)).alias("next_available_checkin"),
            F.coalesce(F.datediff("last_out", "last_in"), F.lit(0)).alias("recent_stay_length"),
        )
    )


def run_monthly_revenue(
    spark: SparkSession, source: str, out: str, year: int = 2024, max_files: int | None = None
) -> DataFrame:
    """Keep one year's monthly revenue per room current as reservation rows stream in."""
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    stays = (
        table_stream(spark, source, "reservations", schemas.RESERVATIONS, max_files)
        .where((F.col("check_in") >= F.lit(lo)) & (F.col("check_in") < F.lit(hi)) & F.col("check_out").isNotNull())
        .select("code", "room_code", "check_in", "check_out", "rate")
        .dropDuplicates(["code"])
    )
    stop = F.least("check_out", F.lit(hi))
    parts = stays.select(
        "room_code", "check_in", "rate", stop.alias("stop"),
        F.explode_outer(F.when(stop > F.col("check_in"), month_starts("check_in", F.date_sub(stop, 1)))).alias("m"),
    )
    amount = F.coalesce("rate", F.lit(0)).cast("decimal(12,2)") * nights_in_range(
        "check_in", "stop", "m", F.add_months("m", 1)
    ).cast("decimal(10,0)")
    wide = parts.groupBy("room_code").agg(
        *[F.sum(F.when(F.month("m") == i + 1, amount)).cast(revenue.REVENUE_TYPE).alias(name) for i, name in enumerate(revenue.MONTHS)]
    )
    run_until_caught_up(wide, f"{out}/_checkpoint", batch_writer(f"{out}/room_months"), output_mode="update")
    schema = T.StructType(
        [T.StructField("room_code", T.StringType())]
        + [T.StructField(m, T.DecimalType(22, 2)) for m in revenue.MONTHS]
    )
    latest = latest_by_key(spark, f"{out}/room_months", schema, ["room_code"])
    stacked = ", ".join(f"{i + 1}, {m}" for i, m in enumerate(revenue.MONTHS))
    return latest.selectExpr("room_code", f"stack(12, {stacked}) AS (month, revenue)").select(
        "room_code", F.col("month").cast("int").alias("month"),
        F.coalesce("revenue", F.lit(0)).cast(revenue.REVENUE_TYPE).alias("revenue"),
    )


# The same results stated in DuckDB SQL for the two streams without a batch twin.

CANCELLATIONS_APPLY_SQL = """
SELECT * FROM reservations
WHERE code NOT IN (SELECT code FROM cancellations WHERE code IS NOT NULL AND lower(confirm) = 'yes')
"""

REQUEST_COUNTS_HOURLY_SQL = """
WITH q AS (SELECT DISTINCT * FROM requests)
SELECT CAST(time_bucket(INTERVAL 1 HOUR, timezone('UTC', submitted_at)) AS TIMESTAMP) AS window_start,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(sum(coalesce(adults, 0) + coalesce(kids, 0)) AS BIGINT) AS guests
FROM q GROUP BY 1
"""
