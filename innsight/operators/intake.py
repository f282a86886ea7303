"""Validation rules for incoming rooms, reservations and requests.

Text is never altered; rows are only flagged.  Each rule set returns the
rows with a ``valid`` flag or a ``problem`` label (the first rule that
applies), and the intake jobs split on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.stays import one_per_code
from innsight.schemas import RESERVATION_COLUMNS, ROOM_COLUMNS


def flag_rooms(rooms: DataFrame) -> DataFrame:
    """Rooms with ``valid``: a non-empty code, known beds, capacity and a non-negative price."""
    c = F.col
    valid = (
        c("room_code").isNotNull() & (c("room_code") != "")
        & c("beds").isNotNull() & c("max_occ").isNotNull() & c("base_price").isNotNull()
        & (c("beds") >= 1) & (c("max_occ") >= 1) & (c("base_price") >= 0)
    )
    return rooms.select(*ROOM_COLUMNS, F.coalesce(valid, F.lit(False)).alias("valid"))


def reservation_problem(known_room) -> F.Column:
    c = F.col
    return (
        F.when(c("check_in").isNull() | c("check_out").isNull(), "missing_date")
        .when(c("check_out") < c("check_in"), "inverted")
        .when(~known_room, "unknown_room")
        .when(c("adults").isNull() | (c("adults") < 1), "no_adults")
        .when(c("rate").isNull() | (c("rate") < 0), "bad_rate")
    )


def flag_reservations(reservations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Every row, copies included, with its ``problem``, null when valid."""
    rows = reservations.select(*RESERVATION_COLUMNS)
    known = rooms.select(F.col("room_code").alias("_known")).distinct()
    joined = rows.join(known, rows["room_code"] == known["_known"], "left")
    return joined.select(*RESERVATION_COLUMNS, reservation_problem(F.col("_known").isNotNull()).alias("problem"))


def flag_requests(requests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Requests with ``problem``: the first of missing_date, empty_stay, bad_party,
    unknown_room, unknown_bed; null when the request can be served as typed."""
    c = F.col
    codes = rooms.select(F.col("room_code").alias("_code")).distinct()
    beds = rooms.select(F.lower("bed_type").alias("_bed")).where(F.col("_bed").isNotNull()).distinct()
    joined = requests.join(codes, requests["room_pref"] == codes["_code"], "left").join(
        beds, F.lower(requests["bed_pref"]) == beds["_bed"], "left"
    )
    problem = (
        F.when(c("begin_date").isNull() | c("end_date").isNull(), "missing_date")
        .when(c("end_date") <= c("begin_date"), "empty_stay")
        .when(c("adults").isNull() | c("kids").isNull() | (c("adults") < 1) | (c("kids") < 0), "bad_party")
        .when(F.coalesce(F.lower("room_pref") != "any", F.lit(True)) & c("_code").isNull(), "unknown_room")
        .when(c("bed_pref").isNull() | ((F.lower("bed_pref") != "any") & c("_bed").isNull()), "unknown_bed")
    )
    return joined.select(*requests.columns, problem.alias("problem"))


def new_keys(delivery: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``delivery`` (one per key) whose key is not in ``target`` yet."""
    return one_per_code(delivery, key).join(target.select(key), key, "left_anti")


# The same results stated in DuckDB SQL.

ROOMS_INTAKE_SQL = """
SELECT *, coalesce(room_code IS NOT NULL AND room_code <> '' AND beds IS NOT NULL AND max_occ IS NOT NULL
                   AND base_price IS NOT NULL AND beds >= 1 AND max_occ >= 1 AND base_price >= 0, false) AS valid
FROM rooms
"""

RESERVATIONS_INTAKE_SQL = """
SELECT DISTINCT v.*,
  CASE WHEN check_in IS NULL OR check_out IS NULL THEN 'missing_date'
       WHEN check_out < check_in THEN 'inverted'
       WHEN room_code IS NULL OR room_code NOT IN (SELECT room_code FROM rooms) THEN 'unknown_room'
       WHEN adults IS NULL OR adults < 1 THEN 'no_adults'
       WHEN rate IS NULL OR rate < 0 THEN 'bad_rate' END AS problem
FROM reservations v
"""

REQUESTS_INTAKE_SQL = """
SELECT q.*,
  CASE WHEN begin_date IS NULL OR end_date IS NULL THEN 'missing_date'
       WHEN end_date <= begin_date THEN 'empty_stay'
       WHEN adults IS NULL OR kids IS NULL OR adults < 1 OR kids < 0 THEN 'bad_party'
       WHEN coalesce(lower(room_pref) <> 'any', true)
            AND NOT coalesce(room_pref IN (SELECT room_code FROM rooms), false) THEN 'unknown_room'
       WHEN bed_pref IS NULL OR (lower(bed_pref) <> 'any'
            AND lower(bed_pref) NOT IN (SELECT lower(bed_type) FROM rooms WHERE bed_type IS NOT NULL)) THEN 'unknown_bed'
  END AS problem
FROM requests q
"""

RESERVATIONS_UPSERT_SQL = "SELECT DISTINCT * FROM reservations"
