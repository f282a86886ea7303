"""Forecasts are checked on held-out history: they must beat naive guesses."""

import datetime as dt
import math

from pyspark.sql import functions as F

from innsight.functions.stays import dated_stays
from innsight.operators import cancellations as cancel_ops
from innsight.operators import forecast
from innsight.operators.occupancy import occupancy_by_month
from innsight.sources.tables import load_table


def _tables(spark, d):
    return (load_table(spark, d, n) for n in ("rooms", "reservations", "requests", "cancellations"))


def test_occupancy_forecast_beats_last_year_on_held_out_months(spark, sf_small):
    rooms, res, _, _ = _tables(spark, sf_small)
    cut = dt.date(2023, 6, 1)
    history = res.where(F.col("check_in") < F.lit(cut))
    fc = forecast.occupancy_forecast(rooms, history, cut, 6, 2, use_bookings=False)
    actual = occupancy_by_month(rooms, res, cut, dt.date(2023, 11, 1)).select("room_code", "month_start", "occupancy")
    joined = fc.join(actual, ["room_code", "month_start"]).collect()
    assert len(joined) == rooms.count() * 6
    mae = sum(abs(r["forecast"] - r["occupancy"]) for r in joined) / len(joined)
    year_before = occupancy_by_month(rooms, res, dt.date(2022, 6, 1), dt.date(2022, 11, 1)).collect()
    before = {(r["room_code"], r["month_start"].month): r["occupancy"] for r in year_before}
    mae_last_year = sum(abs(before[r["room_code"], r["month_start"].month] - r["occupancy"]) for r in joined) / len(joined)
    assert mae < mae_last_year
    assert all(0.0 <= r["forecast"] <= 1.0 for r in joined)


def test_demand_forecast_beats_last_year_on_held_out_nights(spark, sf_small):
    _, res, req, _ = _tables(spark, sf_small)
    cut = dt.date(2023, 6, 1)
    fc = forecast.demand_forecast_by_night(req.limit(0), res.where(F.col("check_in") < F.lit(cut)), cut, 60)
    actual = forecast.nightly_room_nights(res, cut, cut + dt.timedelta(days=59))
    rows = fc.join(actual, "night", "left").fillna(0, ["sold"]).collect()
    assert len(rows) == 60
    err = sum(abs(r["forecast_room_nights"] - r["sold"]) for r in rows)
    lag = dt.timedelta(days=364)
    before = {r["night"]: r["sold"] for r in forecast.nightly_room_nights(res, cut - lag, cut + dt.timedelta(days=59) - lag).collect()}
    assert err < sum(abs(before.get(r["night"] - lag, 0) - r["sold"]) for r in rows)


def test_past_years_are_scaled_without_bounds(spark):
    # made-up stays: one room-night a night in the first year, then ten
    nights = [(dt.date(2022, 1, 3) + dt.timedelta(days=n), 1 if n < 364 else 10) for n in range(728)]
    rows = [(100 * i + k, "R", d, d + dt.timedelta(days=1)) for i, (d, sold) in enumerate(nights) for k in range(sold)]
    stays = spark.createDataFrame(rows, "code long, room_code string, check_in date, check_out date")
    none = spark.createDataFrame([], "begin_date date, end_date date")
    rows = forecast.demand_forecast_by_night(none, stays, dt.date(2022, 1, 3) + dt.timedelta(days=728), 7, 2).collect()
    assert {round(r["forecast_room_nights"], 2) for r in rows} == {10}


def test_cancellation_risk_is_calibrated_on_held_out_codes(spark, odd_dir):
    rooms, res, _, cancels = _tables(spark, odd_dir)
    scored = forecast.cancellation_risk(res, cancels, rooms, dt.date(2024, 6, 1))
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    status = cancel_ops.cancellation_status(cancels, res)
    gone = cancel_ops.cancelled_codes(status).withColumn("cancelled", F.lit(1))
    stays = forecast._segments(dated_stays(res, "room_code", "adults", "kids"), rooms)
    labelled = stays.join(gone, "code", "left").fillna(0, ["cancelled"])
    train = labelled.where(F.col("code") % 5 != 0)
    held = labelled.where(F.col("code") % 5 == 0)
    rate, base = forecast.cancellation_model(train)
    scored_held = held.join(rate, forecast.SEGMENT, "left").select("cancelled", F.coalesce("risk", base).alias("p")).collect()
    base = train.agg(F.avg("cancelled")).first()[0]

    def logloss(rows, p_of):
        eps = 1e-9
        return -sum(math.log(max(eps, p_of(r))) if r["cancelled"] else math.log(max(eps, 1 - p_of(r))) for r in rows) / len(rows)

    model = logloss(scored_held, lambda r: r["p"])
    constant = logloss(scored_held, lambda r: base)
    assert model <= constant * 1.05
    mean_p = sum(r["p"] for r in scored_held) / len(scored_held)
    mean_y = sum(r["cancelled"] for r in scored_held) / len(scored_held)
    assert abs(mean_p - mean_y) < 0.01


def test_cancellation_model_keeps_real_segment_signal(spark):
    import random

    rnd = random.Random(5)
    rows = []
    for i in range(20000):
        month = 1 + i % 12
        p = 0.3 if month == 7 else 0.02
        rows.append(("king", "1", "2", month, 1 if rnd.random() < p else 0))
    df = spark.createDataFrame(rows, "seg_bed string, seg_nights string, seg_party string, seg_month int, cancelled int")
    rate, _ = forecast.cancellation_model(df)
    got = {r["seg_month"]: r["risk"] for r in rate.collect()}
    assert abs(got[7] - 0.3) < 0.03
    assert abs(got[1] - 0.02) < 0.01


def test_forecasts_read_the_stays_once(spark):
    as_of = dt.date(2024, 6, 1)
    rooms = spark.sql("select 'R1' room_code")
    stays = spark.sql("select id code, 'R1' room_code, date_add(date'2023-06-01', int(id)) check_in, date_add(date'2023-06-02', int(id)) check_out from range(300)")
    requests = spark.sql("select date'2024-06-03' begin_date, date'2024-06-05' end_date")
    for found in (forecast.occupancy_forecast(rooms, stays, as_of), forecast.demand_forecast_by_night(requests, stays, as_of)):
        assert "Repartition" not in found._jdf.queryExecution().optimizedPlan().toString()
        assert found.count() > 5
