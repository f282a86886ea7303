"""Hand-derived answers on the made-up fixture in tests/fixture.py."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from innsight.functions.stays import blocks
from innsight.operators import availability, bookings, cancellations, occupancy, revenue
from tests.fixture import D, frames

AS_OF = dt.date(2024, 6, 1)


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def test_room_overview(t):
    rows = occupancy.room_overview(t["rooms"], t["reservations"], AS_OF, 180).collect()
    got = [(r.room_code, r.popularity_score, r.next_available_checkin, r.recent_stay_length) for r in rows]
    assert got == [
        ("A01", 0.07, D("2024-05-30"), 4),
        ("C03", 0.07, D("2024-06-01"), 6),
        ("D04", 0.03, D("2024-06-01"), 1),
        ("F06", 0.0, D("2024-06-01"), 0),
        ("G07", 0.0, D("2024-06-01"), 0),
        ("B02", -0.17, D("2024-07-01"), 0),
        ("E05", -1.18, D("2024-12-30"), 0),
    ]
    occ = {r.room_code: r.occupied_days for r in occupancy.occupied_days(t["reservations"], AS_OF, 180).collect()}
    assert occ == {"A01": 12, "C03": 12, "D04": 5, "F06": 0, "B02": -30, "E05": -212}


def test_blocking_rule(spark):
    cases = [
        ("2024-05-31", "2024-06-01", "2024-06-01", "2024-06-03", False),
        ("2024-05-30", "2024-06-03", "2024-06-01", "2024-06-03", True),
        ("2024-04-10", "2024-04-10", "2024-04-10", "2024-04-12", True),
        ("2024-07-01", "2024-07-04", "2024-07-04", "2024-07-04", True),
        ("2024-07-01", "2024-07-04", "2024-07-02", "2024-06-20", True),
    ]
    df = spark.createDataFrame([tuple(D(x) for x in c[:4]) for c in cases], "i date, o date, b date, e date")
    got = [r[0] for r in df.select(blocks("i", "o", "b", "e")).collect()]
    assert got == [c[4] for c in cases]


def test_room_offers(t):
    offers = availability.room_offers(t["requests"], t["rooms"], t["reservations"]).collect()
    by_req = {}
    for r in sorted(offers, key=lambda r: (r.request_id, r.option_no)):
        by_req.setdefault(r.request_id, (r.match_kind, []))[1].append(r.room_code)
    assert by_req == {
        1: ("exact", ["B02", "C03", "D04", "E05", "F06", "G07"]),
        2: ("exact", ["F06", "G07"]),
        3: ("alternative", ["A01", "B02", "C03", "D04", "G07"]),
        5: ("alternative", ["B02", "C03", "E05", "F06", "G07"]),
        6: ("alternative", ["A01", "B02", "C03", "D04", "F06"]),
    }
    fits = {r.request_id: r.fits for r in availability.capacity_check(t["requests"], t["rooms"]).collect()}
    assert fits == {1: True, 2: True, 3: True, 4: False, 5: True, 6: True}


def test_book_reservations(t):
    offers = availability.room_offers(t["requests"], t["rooms"], t["reservations"])
    new = bookings.book_reservations(t["reservations"], t["requests"], offers, t["choices"]).orderBy("code").collect()
    assert [(r.code, r.room_code, r.check_in, r.check_out, r.rate, r.last_name) for r in new] == [
        (112, "B02", D("2024-06-01"), D("2024-06-03"), Decimal("330.00"), "Lund"),
        (113, "A01", D("2024-05-31"), D("2024-06-03"), Decimal("320.00"), "Nash"),
    ]


def test_cancellations(t):
    remaining, status = cancellations.cancel_reservations(t["reservations"], t["cancellations"])
    assert {(r.code, r.status) for r in status.collect()} == {(102, "cancelled"), (103, "aborted"), (999, "not_found")}
    assert remaining.count() == 10 and remaining.where(F.col("code") == 102).count() == 0


def test_revenue_report(t):
    rows = {r.room_code: r for r in revenue.revenue_report(t["reservations"], 2024).collect()}
    months = revenue.MONTHS
    want = {
        "A01": ([200, 200, 0, 0, 200, 200, 0, 0, 0, 0, 0, 0], 800),
        "B02": ([0, 0, 0, 0, 0, 0, 450, 0, 0, 0, 0, 0], 450),
        "C03": ([0, 0, 1500, 0, 0, 0, 0, 0, 0, 0, 0, 0], 1500),
        "D04": ([0, 0, 0, 100, 100, 0, 0, 0, 0, 0, 0, 0], 201),
        "E05": ([0] * 11 + [400], 400),
        "F06": ([0] * 12, 0),
    }
    assert set(rows) == set(want)
    for room, (cells, total) in want.items():
        assert [rows[room][m] for m in months] == cells
        assert rows[room]["total"] == total
