"""Repair of upcoming double bookings: who keeps the room, and where the others go.

Both questions are settled night by night, so neither lists the pairs of
clashing stays nor brings a room's stays together.  A stay that has the lowest
code on each of its nights goes first whatever the others do; it and those it
displaces leave, and the next stays are first.  A few such steps give the same
answer as a walk through all stays in code order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions.ranking import dense_row_numbers
from innsight.functions.stays import as_date, dated_stays
from innsight.functions.text import tidy
from innsight.session import ensure_checkpoint_dir

FIRST_TRIES = 8


def _saved(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _nights(stays: DataFrame, first_day: Column) -> DataFrame:
    """(code, room_code, night) of every night from ``first_day`` on."""
    return stays.select("code", "room_code", F.explode(
        F.sequence(F.greatest("check_in", first_day), F.date_sub("check_out", 1))).alias("night"))


def _lowest_throughout(nights: DataFrame) -> DataFrame:
    """Codes that are the lowest on each of their nights."""
    lowest = nights.groupBy("room_code", "night").agg(F.min("code").alias("lowest"))
    return nights.join(lowest, ["room_code", "night"]).groupBy("code").agg(
        F.every(F.col("code") == F.col("lowest")).alias("first")).where("first").select("code")


def _meeting(nights: DataFrame, others: DataFrame) -> DataFrame:
    """Codes of ``nights`` that share a room's night with ``others``."""
    return nights.join(others.select("room_code", "night").distinct(), ["room_code", "night"], "left_semi").select("code").distinct()


def displaced_stays(stays: DataFrame, first_day) -> DataFrame:
    """Codes of the stays that lose their room, by ascending code; those begun before ``first_day`` never do.

    ``stays`` are distinct, with at least one night from ``first_day`` on.
    """
    first = as_date(first_day)
    nights = _saved(_nights(stays, first))
    seated = _nights(stays.where(F.col("check_in") < first), first)
    open_nights = nights.join(stays.where(F.col("check_in") >= first).select("code"), "code", "left_semi")
    moving = _saved(_meeting(open_nights, seated))
    # stays that are alone on all nights keep their room and displace nobody
    shared = nights.groupBy("room_code", "night").count().where("count > 1")
    contested = _meeting(open_nights, shared).join(moving, "code", "left_anti")
    left = _saved(open_nights.join(contested, "code", "left_semi"))
    while not left.isEmpty():
        keeping = _saved(_lowest_throughout(left))
        kept = left.join(keeping, "code", "left_semi")
        left = left.join(keeping, "code", "left_anti")
        beaten = _saved(_meeting(left, kept))
        moving = moving.unionByName(beaten)
        left = _saved(left.join(beaten, "code", "left_anti"))
    return _saved(moving)


def _places(rooms: DataFrame) -> DataFrame:
    """Rooms in order of bed type and falling capacity, so that those fit for a party stand in one run of ``place``."""
    usable = rooms.where("max_occ is not null").select("room_code", "max_occ", tidy("bed_type").alias("bed"))
    return dense_row_numbers(usable, [F.col("bed").asc_nulls_first(), F.col("max_occ").desc(), "room_code"], name="place")


def relocate(movers: DataFrame, rooms: DataFrame, taken: DataFrame) -> DataFrame:
    """(code, new_room): a free room of the same bed type and sufficient capacity for each stay; without one, no row.

    ``movers`` has code, bed, guests, check_in and check_out, ``taken`` the
    (room_code, night) pairs already in use.  Every stay tries a few rooms from
    a starting point of its own and takes the first free one; where several
    want the same night, the lowest code gets the room and the others try
    again.  Whoever finds no free room tries eight times as many, until it has
    seen all that fit, so a stay is left over only if each of them is taken.
    """
    places = _places(rooms)
    kinds = places.groupBy("bed", "max_occ").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rooms"))
    fitting = movers.join(kinds.withColumnRenamed("bed", "of"), F.col("bed").eqNullSafe(F.col("of")) & (F.col("max_occ") >= F.col("guests")))
    left = _saved(fitting.groupBy("code", "check_in", "check_out").agg(
        F.min("first").alias("first"), F.sum("rooms").alias("rooms")).withColumn("tries", F.lit(FIRST_TRIES).cast("long")))
    taken, placed = _saved(taken), None
    while not left.isEmpty():
        tried = left.select("*", F.explode(F.sequence(F.lit(0), F.least("tries", "rooms") - 1)).alias("step"))
        tried = tried.withColumn("place", F.col("first") + (F.pmod(F.xxhash64("code"), "rooms") + F.col("step")) % F.col("rooms"))
        tried = tried.join(places.select("place", "room_code"), "place").select("code", "room_code", "check_in", "check_out", "step")
        nights = tried.select("*", F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("night"))
        full = nights.join(taken, ["room_code", "night"], "left_semi").select("code", "room_code").distinct()
        wish = _saved(tried.join(full, ["code", "room_code"], "left_anti").groupBy("code", "check_in", "check_out").agg(
            F.min(F.struct("step", "room_code")).alias("wish")).select("code", "check_in", "check_out", "wish.room_code"))
        wished = wish.select("code", "room_code", F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("night"))
        given = _saved(wish.join(_lowest_throughout(wished), "code", "left_semi").select("code", F.col("room_code").alias("new_room")))
        placed = given if placed is None else placed.unionByName(given)
        taken = _saved(taken.unionByName(wished.join(given, "code", "left_semi").select("room_code", "night")))
        # without a free room among all that fit, a stay is done; with one, it lost that to a lower code
        waiting = left.join(given, "code", "left_anti").join(wish.select("code", F.lit(True).alias("again")), "code", "left")
        left = _saved(waiting.where("again or tries < rooms").withColumn(
            "tries", F.when(F.col("again"), F.col("tries")).otherwise(F.col("tries") * 8)).drop("again"))
    return movers.select("code", F.lit(None).cast("string").alias("new_room")).limit(0) if placed is None else _saved(placed)


def repair_double_bookings(reservations: DataFrame, rooms: DataFrame, first_day, shared_rooms: tuple[str, ...] = ()) -> DataFrame:
    """One row for each upcoming stay that must leave its room: whom it clashes with and where it can go.

    Upcoming stays end after ``first_day``.  In each room earlier bookings keep
    their place; a later one that clashes with them moves to a free room of the
    same bed type that holds its party, if there is one.  ``shared_rooms`` are
    sold by the bed, so their stays never clash and nobody is moved there.
    Columns: code, room_code, check_in, check_out, clashes_with, new_room.
    """
    first = as_date(first_day)
    single = rooms.where(~F.col("room_code").isin(*shared_rooms)) if shared_rooms else rooms
    upcoming = dated_stays(
        reservations.where((F.col("check_out") > first) & (F.col("check_in") < F.col("check_out"))), "room_code", "adults", "kids")
    stays = _saved(upcoming.join(single.select("room_code", tidy("bed_type").alias("bed")), "room_code"))
    moving = displaced_stays(stays, first)
    movers = _saved(stays.join(moving, "code", "left_semi").withColumn(
        "guests", F.coalesce("adults", F.lit(0)) + F.coalesce("kids", F.lit(0))))
    kept = _nights(stays.join(moving, "code", "left_anti"), first).groupBy("room_code", "night").agg(F.min("code").alias("keeper"))
    kept = _saved(kept)
    clash = _nights(movers, first).join(kept, ["room_code", "night"]).groupBy("code").agg(F.min("keeper").alias("clashes_with"))
    new_rooms = relocate(movers, single, kept.select("room_code", "night"))
    return movers.join(clash, "code").join(new_rooms, "code", "left").select(
        "code", "room_code", "check_in", "check_out", "clashes_with", "new_room")


def with_moves(reservations: DataFrame, moves: DataFrame) -> DataFrame:
    """``reservations`` with the new room of every stay that got one."""
    found = moves.where("new_room is not null").select("code", "new_room")
    columns = [F.coalesce("new_room", "room_code").alias("room_code") if c == "room_code" else F.col(c) for c in reservations.columns]
    return reservations.join(found, "code", "left").select(*columns)
