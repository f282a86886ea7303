import datetime as dt
import random

import pytest

from innsight.operators import availability, cancellations
from innsight.plans import matching_jobs as jobs
from innsight.sources.tables import Tables
from tests.oracle import assert_same


def test_offers_are_numbered_across_blocks_of_rooms(spark, sf_small, monkeypatch):
    monkeypatch.setattr(availability, "ROOMS_PER_BLOCK", 3)
    assert_same(jobs.room_offers(spark, sf_small), sf_small, availability.ROOM_OFFERS_SQL)


def test_free_rooms_are_kept_as_lists_not_pairs(spark, sf_small):
    t = Tables(spark, sf_small)
    free = availability.free_matches(t.requests, availability.ranked_rooms(t.rooms), t.reservations)
    rooms = availability.available_rooms(t.requests, t.rooms, t.reservations)
    assert free.count() == rooms.select("request_id").distinct().count() < rooms.count()


def _blocks(i, o, b, e):
    return i <= b < o or i < e <= o or (b <= i and o <= e)


def test_free_rooms_are_saved_as_bits_and_right_for_any_dates(spark, monkeypatch):
    monkeypatch.setattr(availability, "ROOMS_PER_BLOCK", 100)
    rng, day = random.Random(5), dt.date(2024, 6, 1)
    # rooms, stays and requests made up for this test, some with no nights or inverted dates
    codes = [f"R{n:03d}" for n in range(150)]
    dates = lambda: (lambda a: (day + dt.timedelta(a), day + dt.timedelta(a + rng.randint(-3, 5))))(rng.randint(0, 25))
    stays = [(n, rng.choice(codes), *dates()) for n in range(400)]
    asked = [(n, *dates(), 1, 0, rng.choice(["Any", rng.choice(codes)]), "any") for n in range(60)]
    rooms = spark.createDataFrame(
        [(c, c, 1, "King", 2, 80.0, "Plain") for c in codes],
        "room_code string, room_name string, beds int, bed_type string, max_occ int, base_price double, decor string")
    free = availability.free_matches(
        spark.createDataFrame(asked, "request_id long, begin_date date, end_date date, adults int, kids int, room_pref string, bed_pref string"),
        availability.ranked_rooms(rooms),
        spark.createDataFrame(stays, "code long, room_code string, check_in date, check_out date"))
    saved = [line for line in _plan(free).splitlines() if "LogicalRDD" in line]
    assert any("bits#" in line for line in saved) and not any("free#" in line for line in saved)
    got = {}
    for row in sorted(free.collect(), key=lambda r: (r["request_id"], r["earlier"])):
        assert row["earlier"] == len(got.setdefault(row["request_id"], []))
        got[row["request_id"]] += [codes[r - 1] for r in row["free"]]
    wanted = {q: [c for c in codes if pref in ("Any", c) and not any(r == c and _blocks(i, o, b, e) for _, r, i, o in stays)]
              for q, b, e, _, _, pref, _ in asked}
    assert got == {q: found for q, found in wanted.items() if found}


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_chosen_offers_are_looked_up_not_written_out(spark, sf_small, monkeypatch):
    monkeypatch.setattr(availability, "ROOMS_PER_BLOCK", 3)
    t = Tables(spark, sf_small)
    every = availability.room_offers(t.requests, t.rooms, t.reservations)
    chosen = availability.room_offers(t.requests, t.rooms, t.reservations, choices=t.choices)
    wanted = every.join(t.choices, ["request_id", "option_no"], "left_semi").select(*chosen.columns)
    assert sorted(map(str, chosen.collect())) == sorted(map(str, wanted.collect())) != []
    assert "posexplode" in _plan(every) and "posexplode" not in _plan(chosen)


def test_unmet_demand_needs_no_rooms(spark, sf_small):
    assert "posexplode" not in _plan(jobs.unmet_demand_by_night(spark, sf_small))
