"""Laws the operators must obey, checked on generated and odd rows."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from hypothesis import strategies as st
from pyspark.sql import functions as F
from innsight.operators import availability, bookings, cancellations, occupancy, revenue
from innsight.sources.tables import load_table
from tests.fixture import T0

BASE = dt.date(2024, 1, 1)
row = st.tuples(st.integers(0, 99_999), st.integers(0, 730), st.integers(-5, 400))


def walk_price(cents, begin, end):
    total = Decimal(0)
    d = begin
    price = Decimal(cents) / 100
    while d < end:
        total += price * Decimal("1.1") if d.weekday() >= 5 else price
        d += dt.timedelta(days=1)
    return total.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_monthly_revenue_adds_up_to_the_nights(spark, odd_dir):
    res = load_table(spark, odd_dir, "reservations")
    monthly = revenue.monthly_revenue(res, 2024).agg(F.sum("revenue")).first()[0]
    nightly = revenue.stay_nights(res, 2024).agg(F.sum(F.coalesce("rate", F.lit(0)))).first()[0]
    assert monthly == nightly


def test_free_rooms_never_conflict(spark, odd_dir):
    req, rooms, res = (load_table(spark, odd_dir, n) for n in ("requests", "rooms", "reservations"))
    free = availability.available_rooms(req, rooms, res).select("request_id", "room_code")
    blocked = availability.stay_conflicts(req, res).select("request_id", "room_code")
    assert free.join(blocked, ["request_id", "room_code"]).count() == 0


def test_result_does_not_depend_on_partitioning(spark, odd_dir):
    rooms, res = load_table(spark, odd_dir, "rooms"), load_table(spark, odd_dir, "reservations")
    a = occupancy.room_overview(rooms, res).collect()
    b = occupancy.room_overview(rooms.repartition(3), res.repartition(11, "check_in")).collect()
    assert a == b


def test_booking_then_cancelling_restores_the_table(spark, sf_small):
    req, rooms, res, choices = (load_table(spark, sf_small, n) for n in ("requests", "rooms", "reservations", "choices"))
    offers = availability.room_offers(req, rooms, res)
    new = bookings.book_reservations(res, req, offers, choices)
    from innsight import schemas

    grown = res.unionByName(new.select(*schemas.RESERVATION_COLUMNS))
    answers = new.select(
        F.col("code").alias("cancel_id"), "code", F.lit("yes").alias("confirm"), F.lit(T0).alias("requested_at")
    )
    remaining, status = cancellations.cancel_reservations(grown, answers)
    assert status.where("status <> 'cancelled'").count() == 0
    assert remaining.exceptAll(res).count() == 0 and res.exceptAll(remaining).count() == 0
