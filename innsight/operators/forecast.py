"""Forecasts learned from past stays and requests.

Each model is a set of grouped aggregates over history (seasonal averages,
growth ratios, smoothed segment rates) joined to the rows to score, so
training and scoring are ordinary Spark aggregations and joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.stays import dated_stays, night_dates
from innsight.functions.text import tidy
from innsight.operators import cancellations as cancel_ops
from innsight.operators.occupancy import occupancy_by_month
from innsight.session import ensure_checkpoint_dir


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    return dt.date(d.year + y, m + 1, 1)


def occupancy_forecast(
    rooms: DataFrame, reservations: DataFrame, as_of: dt.date, horizon_months: int = 6, history_years: int = 3,
    use_bookings: bool = True,
) -> DataFrame:
    """Per room and coming month: occupancy on the books and the forecast share of nights.

    The estimate is the room's average occupancy in the same calendar month
    of the ``history_years`` before ``as_of``, shrunk towards the all-room
    average of that month (weight 1/2), and scaled by the room's growth:
    occupancy of the last 12 months over the 12 before.  All rooms' average
    is added to both sides, so a room with little history grows as all do.
    The forecast is the larger of that estimate and what is already booked.
    Columns: room_code, month_start, on_books, forecast.
    """
    first = _add_months(as_of.replace(day=1), -12 * history_years)
    last = _add_months(as_of.replace(day=1), horizon_months - 1)
    ensure_checkpoint_dir(reservations.sparkSession)
    # all averages below read these few months per room, so the stays are read once
    monthly = occupancy_by_month(rooms, reservations, first, last).select("room_code", "month_start", "occupancy").checkpoint()
    start = as_of.replace(day=1)
    past = monthly.where(F.col("month_start") < F.lit(start))
    season = past.groupBy("room_code", F.month("month_start").alias("m")).agg(F.avg("occupancy").alias("room_season"))
    all_rooms = past.groupBy(F.month("month_start").alias("m")).agg(F.avg("occupancy").alias("all_season"))
    year_ago = _add_months(start, -12)
    two_years = _add_months(start, -24)
    recent = F.avg(F.when(F.col("month_start") >= F.lit(year_ago), F.col("occupancy")))
    older = F.avg(F.when(F.col("month_start").between(F.lit(two_years), F.date_sub(F.lit(year_ago), 1)), F.col("occupancy")))
    all_recent, all_older = past.agg(recent.alias("v")).scalar(), past.agg(older.alias("v")).scalar()
    growth = past.groupBy("room_code").agg(recent.alias("recent"), older.alias("older")).select(
        "room_code",
        F.coalesce(F.try_divide(F.coalesce("recent", F.lit(0.0)) + all_recent, F.coalesce("older", F.lit(0.0)) + all_older),
                   F.lit(1.0)).alias("growth"),
    )
    coming = monthly.where(F.col("month_start") >= F.lit(start)).withColumn("m", F.month("month_start"))
    est = (
        coming.join(season, ["room_code", "m"], "left")
        .join(all_rooms, "m", "left")
        .join(growth, "room_code", "left")
        .withColumn(
            "estimate",
            F.least(
                F.lit(1.0),
                (0.5 * F.coalesce("room_season", "all_season", F.lit(0.0)) + 0.5 * F.coalesce("all_season", F.lit(0.0)))
                * F.coalesce("growth", F.lit(1.0)),
            ),
        )
    )
    on_books = F.col("occupancy") if use_bookings else F.lit(0.0)
    return est.select(
        "room_code", "month_start", on_books.alias("on_books"),
        F.greatest(on_books, F.col("estimate")).alias("forecast"),
    )


def nightly_room_nights(reservations: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Room-nights sold per night in ``[first, last]`` (each code once)."""
    stop = last + dt.timedelta(days=1)
    stays = dated_stays(
        reservations.where((F.col("check_out") > F.lit(first)) & (F.col("check_in") < F.lit(stop)))
    )
    nights = stays.select(
        F.explode(night_dates(F.greatest("check_in", F.lit(first)), F.least("check_out", F.lit(stop)))).alias("night")
    )
    return nights.groupBy("night").agg(F.count(F.lit(1)).alias("sold"))


def demand_forecast_by_night(
    requests: DataFrame, reservations: DataFrame, as_of: dt.date, horizon_days: int = 92, history_years: int = 3
) -> DataFrame:
    """Per coming night: room-nights booked, asked for in open requests, and forecast.

    History gives, for each coming night, the room-nights sold on the same
    weekday 52, 104 and 156 weeks earlier and in the weeks next to these.
    Each is scaled by how much more a night of the last 52 weeks sold than one
    of its own year; their mean is the seasonal demand.  Nights before
    the first sale don't count.  The forecast is the larger of the seasonal demand and
    booked plus requested room-nights.
    Columns: night, booked_room_nights, requested_room_nights, forecast_room_nights.
    """
    last = as_of + dt.timedelta(days=horizon_days - 1)
    hist_first = as_of - dt.timedelta(days=364 * history_years)
    spark = reservations.sparkSession
    ensure_checkpoint_dir(spark)
    sold = nightly_room_nights(reservations, hist_first, last).checkpoint()  # one row per night, read several times
    grid = spark.range(1).select(F.explode(F.sequence(F.lit(as_of), F.lit(last))).alias("night"))
    lags = [364 * year + week for year in range(1, history_years + 1) for week in (-7, 0, 7)]
    years_back = F.ceil(F.datediff(F.lit(as_of), "past") / 364)
    past_sold = sold.where(F.col("night") < F.lit(as_of)).withColumnRenamed("night", "past")
    levels = past_sold.groupBy(years_back.alias("years")).agg(F.avg("sold").alias("level"))
    latest = levels.agg(F.min_by("level", "years").alias("v")).scalar()
    opened = past_sold.agg(F.min("past").alias("v")).scalar()
    lagged = (
        grid.select("night", F.explode(F.array(*map(F.lit, lags))).alias("lag"))
        .withColumn("past", F.date_sub("night", F.col("lag")))
        .where((F.col("past") < F.lit(as_of)) & (F.col("past") >= opened))
        .join(past_sold, "past", "left").withColumn("years", years_back).join(levels, "years")
    )
    seasonal = lagged.groupBy("night").agg(F.avg(F.coalesce("sold", F.lit(0)) * latest / F.col("level")).alias("seasonal"))
    asked = (
        requests.where(F.col("begin_date").isNotNull() & F.col("end_date").isNotNull())
        .select(F.explode(night_dates("begin_date", "end_date")).alias("night"))
        .groupBy("night")
        .agg(F.count(F.lit(1)).alias("requested"))
    )
    return (
        grid.join(sold, "night", "left")
        .join(asked, "night", "left")
        .join(seasonal, "night", "left")
        .select(
            "night",
            F.coalesce("sold", F.lit(0)).cast("long").alias("booked_room_nights"),
            F.coalesce("requested", F.lit(0)).cast("long").alias("requested_room_nights"),
            F.greatest(
                (F.coalesce("sold", F.lit(0)) + F.coalesce("requested", F.lit(0))).cast("double"),
                F.coalesce("seasonal", F.lit(0.0)),
            ).alias("forecast_room_nights"),
        )
    )


def _segments(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    nights = F.datediff("check_out", "check_in")
    party = F.coalesce("adults", F.lit(0)) + F.coalesce("kids", F.lit(0))
    return stays.join(rooms.select("room_code", tidy("bed_type").alias("bed")), "room_code", "left").select(
        "*",
        F.coalesce("bed", F.lit("unknown")).alias("seg_bed"),
        F.when(nights <= 1, "1").when(nights <= 3, "2-3").when(nights <= 7, "4-7").otherwise("8+").alias("seg_nights"),
        F.when(party <= 1, "1").when(party == 2, "2").when(party <= 4, "3-4").otherwise("5+").alias("seg_party"),
        F.month("check_in").alias("seg_month"),
    )


SEGMENT = ["seg_bed", "seg_nights", "seg_party", "seg_month"]


def cancellation_model(labelled: DataFrame) -> tuple[DataFrame, object]:
    """Cancelled share per segment, shrunk towards the overall share by empirical Bayes.

    ``labelled`` carries a 0/1 ``cancelled`` label and the segment columns.
    The prior weight is set from the data (beta-binomial method of moments):
    when segment shares vary no more than sampling noise explains, the
    weight is huge and every segment gets the overall share; the more real
    spread there is, the more each segment keeps its own share.  Returns
    (segment rates, overall share as a scalar column).
    """
    seg = labelled.groupBy(*SEGMENT).agg(
        F.sum("cancelled").cast("double").alias("y"), F.count(F.lit(1)).cast("double").alias("n")
    )
    totals = seg.agg(F.sum("y").alias("Y"), F.sum("n").alias("N"), F.count(F.lit(1)).alias("S"))
    base = totals.select(F.col("Y") / F.col("N")).scalar()
    spread = seg.agg((F.sum(F.col("n") * F.pow(F.col("y") / F.col("n") - base, 2)) / F.sum("n")).alias("v"))
    noise = totals.select(base * (1 - base) * F.col("S") / F.col("N")).scalar()
    tau2 = spread.select(F.greatest(F.col("v") - noise, F.lit(0.0))).scalar()
    weight = F.when(tau2 > 0, F.greatest(base * (1 - base) / tau2 - 1, F.lit(0.0))).otherwise(F.lit(1e12))
    rate = seg.select(*SEGMENT, ((F.col("y") + weight * base) / (F.col("n") + weight)).alias("risk"))
    return rate, base


def cancellation_risk(
    reservations: DataFrame, cancellations: DataFrame, rooms: DataFrame, as_of: dt.date
) -> DataFrame:
    """Chance that each future reservation gets cancelled.

    Past stays (check-in before ``as_of``) are labelled cancelled when a
    confirmed answer removed their code; the smoothed cancelled share of
    their segment (bed type, nights, party size, check-in month) is the
    risk of future stays in the same segment.  Columns: code, room_code,
    check_in, risk.
    """
    status = cancel_ops.cancellation_status(cancellations, reservations)
    gone = cancel_ops.cancelled_codes(status).withColumn("cancelled", F.lit(1))
    stays = _segments(dated_stays(reservations, "room_code", "adults", "kids"), rooms)
    past = stays.where(F.col("check_in") < F.lit(as_of)).join(gone, "code", "left").fillna(0, ["cancelled"])
    rate, base = cancellation_model(past)
    future = stays.where(F.col("check_in") >= F.lit(as_of))
    return future.join(rate, SEGMENT, "left").select(
        "code", "room_code", "check_in", F.coalesce("risk", F.lit(base)).cast("double").alias("risk")
    )
