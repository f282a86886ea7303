"""Double-booking repair against a walk through the stays one by one."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from innsight import schemas
from innsight.operators.repair import repair_double_bookings
from innsight.plans import batch_jobs
from innsight.sources.tables import Tables

TODAY = dt.date(2024, 6, 1)


def clash(a, b):
    return a.check_in < b.check_out and b.check_in < a.check_out


def check(rooms, reservations, moves, dormitories=("HALL01",)):
    """Keepers and clashes equal the walk; new rooms fit, are free and are missing only where none could be free."""
    rooms = {r.room_code: r for r in rooms.collect() if r.room_code not in dormitories}
    stays = {}
    for s in reservations.collect():
        if s.check_in and s.check_out and s.check_in < s.check_out and s.check_out > TODAY and s.room_code in rooms:
            stays[s.code] = s
    kept, moving = {}, []
    for s in sorted(stays.values(), key=lambda s: (s.check_in >= TODAY, s.code)):
        if s.check_in >= TODAY and any(clash(s, k) for k in kept.get(s.room_code, [])):
            moving.append(s)
        else:
            kept.setdefault(s.room_code, []).append(s)
    found = {m.code: m for m in moves.collect()}
    assert set(found) == {s.code for s in moving}
    for s in moving:
        assert found[s.code].clashes_with == min(k.code for k in kept[s.room_code] if clash(s, k))
        assert (found[s.code].room_code, found[s.code].check_in, found[s.code].check_out) == (s.room_code, s.check_in, s.check_out)
    filled = {code: list(held) for code, held in kept.items()}

    def bed(room):
        return room.bed_type.strip(" ").lower() if room.bed_type is not None else None

    def fits(s, room):
        return bed(room) == bed(rooms[s.room_code]) and room.max_occ is not None and room.max_occ >= (s.adults or 0) + (s.kids or 0)

    for s in moving:
        new = found[s.code].new_room
        if new is not None:
            assert fits(s, rooms[new]) and not any(clash(s, k) for k in filled.get(new, []))
            filled.setdefault(new, []).append(s)
    for s in moving:
        if found[s.code].new_room is None:
            assert all(any(clash(s, k) for k in filled.get(c, [])) for c, r in rooms.items() if fits(s, r))
    return found


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_equals_the_walk_and_writes_its_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    t = Tables(spark, folder)
    found = check(t.rooms, t.reservations, batch_jobs.double_booking_repair(spark, folder))
    store = f"{batch_jobs.store_dir(spark, folder)}/double_bookings/{batch_jobs.delivery(spark, folder, 'rooms', 'reservations')}"
    after = spark.read.parquet(f"{store}/reservations")
    assert after.count() == t.reservations.count()
    changed = {r.code: r.room_code for r in after.select("code", "room_code").exceptAll(t.reservations.select("code", "room_code")).collect()}
    assert changed == {c: m.new_room for c, m in found.items() if m.new_room}
    assert {r.code for r in spark.read.parquet(f"{store}/unplaced").collect()} == {c for c, m in found.items() if not m.new_room}


def test_crowded_rooms(spark):
    """Made-up stays in few rooms: long chains of clashes, and not enough rooms for all."""
    pick = random.Random(4)
    rooms = [(f"R{i}", "Room", 1, pick.choice(["King", "king ", None]), pick.choice([2, 4, None]), Decimal(100), "plain") for i in range(12)]
    stays = []
    for code in range(220):
        begin = TODAY + dt.timedelta(pick.randint(-5, 50))
        stays.append((code, f"R{pick.randrange(5)}", begin, begin + dt.timedelta(pick.randint(0, 9)), None, "A", "B", pick.choice([1, 2, None]), pick.choice([0, 2])))
    pick.shuffle(stays)
    rooms, stays = spark.createDataFrame(rooms, schemas.ROOMS), spark.createDataFrame(stays, schemas.RESERVATIONS)
    found = check(rooms, stays, repair_double_bookings(stays, rooms, TODAY))
    assert {m.new_room is None for m in found.values()} == {True, False}
    assert repair_double_bookings(stays.limit(0), rooms, TODAY).count() == 0
