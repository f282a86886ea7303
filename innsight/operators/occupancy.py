"""Occupancy, popularity and calendars of rooms.

Duplicate reservation rows (same ``code``) are copies of one booking.
Aggregates that copies cannot change (``min``/``max``) run straight over the
scan with map-side partial aggregation; only sums de-duplicate, and only
over the rows a pushed-down date filter lets through.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.stays import as_date, dated_stays, night_dates, one_per_code
from innsight.schemas import ROOM_COLUMNS

AS_OF = dt.date(2024, 6, 1)
WINDOW_DAYS = 180


def _dated(reservations: DataFrame) -> DataFrame:
    return reservations.where(F.col("check_in").isNotNull() & F.col("check_out").isNotNull())


def occupied_days(reservations: DataFrame, as_of=AS_OF, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per room code, stay days clipped to ``[as_of - window_days, as_of)``.

    Only stays with ``check_out > lo`` count.  There is deliberately no upper
    bound on ``check_in``: a stay starting after ``as_of`` adds a negative
    amount, and overlapping stays each add their days, which is how the
    popularity score has always been defined.  Columns: room_code,
    occupied_days (BIGINT).
    """
    as_of_c = as_date(as_of)
    lo = F.date_sub(as_of_c, window_days)
    stays = dated_stays(_dated(reservations).where(F.col("check_out") > lo), "room_code")
    days = F.datediff(F.least("check_out", as_of_c), F.greatest("check_in", lo))
    return stays.groupBy("room_code").agg(F.sum(days).cast("long").alias("occupied_days"))


def popularity(occupied, window_days: int = WINDOW_DAYS):
    """Occupied share of the window, rounded half away from zero to 2 places."""
    share = F.coalesce(occupied, F.lit(0)).cast("decimal(20,0)") / F.lit(window_days)
    return F.round(share, 2).cast("double")


def room_overview(rooms: DataFrame, reservations: DataFrame, as_of=AS_OF, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Every room with its popularity, next available check-in and last stay length.

    * ``popularity_score``: :func:`occupied_days` / ``window_days``, 2 places.
    * ``next_available_checkin``: earliest check-in among stays still open on
      ``as_of`` (``check_out > as_of``), else ``as_of``.  This is an occupied
      date, possibly in the past, as the overview has always shown it.
    * ``recent_stay_length``: latest check-out minus latest check-in over
      finished stays (``check_out <= as_of``), the two maxima taken
      independently; 0 when there is none.

    Stays match rooms on the exact room code.  Rows: one per room, most
    popular first, then by room code.
    """
    as_of_c = as_date(as_of)
    done = F.col("check_out") <= as_of_c
    bounds = (
        _dated(reservations)
        .select("room_code", "check_in", "check_out")
        .groupBy("room_code")
        .agg(
            F.min(F.when(~done, F.col("check_in"))).alias("next_in"),
            F.max(F.when(done, F.col("check_out"))).alias("last_out"),
            F.max(F.when(done, F.col("check_in"))).alias("last_in"),
        )
    )
    occ = occupied_days(reservations, as_of_c, window_days)
    return (
        rooms.select(*ROOM_COLUMNS)
        .join(occ, "room_code", "left")
        .join(bounds, "room_code", "left")
        .select(
            *ROOM_COLUMNS,
            popularity(F.col("occupied_days"), window_days).alias("popularity_score"),
            F.coalesce("next_in", as_of_c).alias("next_available_checkin"),
            F.coalesce(F.datediff("last_out", "last_in"), F.lit(0)).alias("recent_stay_length"),
        )
        .orderBy(F.desc("popularity_score"), "room_code")
    )



def room_popularity(rooms: DataFrame, reservations: DataFrame, as_of=AS_OF, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Every room's occupied days and popularity score (0 when no stay qualifies)."""
    occ = occupied_days(reservations, as_of, window_days)
    return rooms.select("room_code").join(occ, "room_code", "left").select(
        "room_code",
        F.coalesce("occupied_days", F.lit(0)).cast("long").alias("occupied_days"),
        popularity(F.col("occupied_days"), window_days).alias("popularity_score"),
    )


def next_available_checkin(rooms: DataFrame, reservations: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per room, the earliest check-in among stays open on ``as_of``, else ``as_of``."""
    as_of_c = as_date(as_of)
    nxt = (
        _dated(reservations).where(F.col("check_out") > as_of_c)
        .groupBy("room_code").agg(F.min("check_in").alias("next_in"))
    )
    return rooms.select("room_code").join(nxt, "room_code", "left").select(
        "room_code", F.coalesce("next_in", as_of_c).alias("next_available_checkin")
    )


def recent_stay_length(rooms: DataFrame, reservations: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per room, latest check-out minus latest check-in over finished stays, else 0."""
    as_of_c = as_date(as_of)
    done = (
        _dated(reservations).where(F.col("check_out") <= as_of_c)
        .groupBy("room_code").agg(F.datediff(F.max("check_out"), F.max("check_in")).alias("n"))
    )
    return rooms.select("room_code").join(done, "room_code", "left").select(
        "room_code", F.coalesce("n", F.lit(0)).alias("recent_stay_length")
    )

def popularity_history(rooms: DataFrame, reservations: DataFrame, as_of_dates, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Each room's popularity score as it stood on each of ``as_of_dates``.

    A stay is relevant to ``as_of`` when ``check_out > as_of - window_days``,
    so each stay is paired only with the dates it counts for (at most
    ``len(as_of_dates)``, none for old stays) before one grouped sum; no
    per-date pass over the table.  Columns: as_of, room_code,
    popularity_score.
    """
    dates = sorted(as_date(d) if isinstance(d, str) else d for d in as_of_dates)
    first_lo = dates[0] - dt.timedelta(days=window_days)
    date_arr = F.array(*[F.lit(d) for d in dates])
    stays = dated_stays(_dated(reservations).where(F.col("check_out") > F.lit(first_lo)), "room_code")
    per_date = stays.select(
        "room_code",
        "check_in",
        "check_out",
        F.explode(
            F.filter(date_arr, lambda d: F.col("check_out") > F.date_sub(d, window_days))
        ).alias("as_of"),
    )
    lo = F.date_sub("as_of", window_days)
    sums = per_date.groupBy("as_of", "room_code").agg(
        F.sum(F.datediff(F.least("check_out", "as_of"), F.greatest("check_in", lo))).alias("occupied_days")
    )
    grid = rooms.select("room_code", F.explode(date_arr).alias("as_of"))
    return grid.join(sums, ["as_of", "room_code"], "left").select(
        "as_of", "room_code", popularity(F.col("occupied_days"), window_days).alias("popularity_score")
    )


def _month_grid(rooms: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    return rooms.select("room_code", F.explode(months).alias("month_start"))


def occupancy_by_month(rooms: DataFrame, reservations: DataFrame, first_month=dt.date(2021, 1, 1), last_month=dt.date(2025, 12, 1)) -> DataFrame:
    """Per room and month: nights sold, distinct nights occupied, and their share.

    Stays are expanded to nights and counted per (room, night) first; the
    key includes the night, so a room carrying a large share of all stays is
    spread over many tasks and partial aggregation collapses overlapping
    stays before the shuffle.  Columns: room_code, month_start, stay_nights,
    occupied_nights, occupancy.
    """
    lo = first_month
    hi = (last_month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    stays = dated_stays(
        _dated(reservations).where((F.col("check_out") > F.lit(lo)) & (F.col("check_in") < F.lit(hi))),
        "room_code",
    ).join(rooms.select("room_code"), "room_code", "left_semi")
    nights = stays.select(
        "room_code",
        F.explode(night_dates(F.greatest("check_in", F.lit(lo)), F.least("check_out", F.lit(hi)))).alias("night"),
    )
    per_night = nights.groupBy("room_code", "night").agg(F.count(F.lit(1)).alias("n"))
    per_month = per_night.groupBy("room_code", F.trunc("night", "month").alias("month_start")).agg(
        F.sum("n").alias("stay_nights"), F.count(F.lit(1)).cast("int").alias("occupied_nights")
    )
    days_in_month = F.dayofmonth(F.last_day("month_start"))
    return (
        _month_grid(rooms, first_month, last_month)
        .join(per_month, ["room_code", "month_start"], "left")
        .select(
            "room_code",
            "month_start",
            F.coalesce("stay_nights", F.lit(0)).cast("long").alias("stay_nights"),
            F.coalesce("occupied_nights", F.lit(0)).cast("int").alias("occupied_nights"),
            (F.coalesce("occupied_nights", F.lit(0)) / days_in_month).cast("double").alias("occupancy"),
        )
    )


def _nights_between(reservations: DataFrame, first: dt.date, last: dt.date, *columns: str) -> DataFrame:
    """Distinct stays touching ``[first, last]``, one row per night inside it."""
    stop = last + dt.timedelta(days=1)
    stays = dated_stays(
        _dated(reservations).where((F.col("check_out") > F.lit(first)) & (F.col("check_in") < F.lit(stop))),
        "room_code",
        *columns,
    )
    return stays.select(
        "code",
        "room_code",
        *columns,
        F.explode(night_dates(F.greatest("check_in", F.lit(first)), F.least("check_out", F.lit(stop)))).alias("night"),
    )


def _night_grid(first: dt.date, last: dt.date):
    return F.explode(F.sequence(F.lit(first), F.lit(last))).alias("night")


def free_rooms_by_night(rooms: DataFrame, reservations: DataFrame, first=dt.date(2024, 6, 1), last=dt.date(2024, 8, 31)) -> DataFrame:
    """For each night in ``[first, last]``, rooms with no stay and rooms taken."""
    taken = (
        _nights_between(reservations, first, last)
        .join(rooms.select("room_code"), "room_code", "left_semi")
        .select("room_code", "night")
        .distinct()
        .groupBy("night")
        .agg(F.count(F.lit(1)).alias("taken_rooms"))
    )
    total = rooms.select(F.count(F.lit(1))).scalar()
    grid = rooms.sparkSession.range(1).select(_night_grid(first, last))
    return grid.join(taken, "night", "left").select(
        "night",
        (total - F.coalesce("taken_rooms", F.lit(0))).cast("long").alias("free_rooms"),
        F.coalesce("taken_rooms", F.lit(0)).cast("long").alias("taken_rooms"),
    )


def room_calendar(rooms: DataFrame, reservations: DataFrame, first=dt.date(2024, 6, 1), last=dt.date(2024, 8, 31)) -> DataFrame:
    """Night-by-night calendar of every room: stays, guests and the first code holding it."""
    guests = F.coalesce("adults", F.lit(0)) + F.coalesce("kids", F.lit(0))
    held = (
        _nights_between(reservations, first, last, "adults", "kids")
        .groupBy("room_code", "night")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.sum(guests).cast("long").alias("guests"),
            F.min("code").alias("first_code"),
        )
    )
    grid = rooms.select("room_code", _night_grid(first, last))
    return grid.join(held, ["room_code", "night"], "left").select(
        "room_code",
        "night",
        F.coalesce("stays", F.lit(0)).cast("long").alias("stays"),
        F.coalesce("guests", F.lit(0)).cast("long").alias("guests"),
        "first_code",
    )


def daily_arrivals_departures(reservations: DataFrame) -> DataFrame:
    """Per day: arrivals, departures and stays in house, in one grouped pass.

    Each stay emits an arrival event, a departure event and one in-house
    event per night; a single aggregation by day counts them all.
    """
    stays = reservations.select("code", "check_in", "check_out").transform(one_per_code)
    events = stays.select(
        F.explode(
            F.concat(
                F.array(
                    F.struct(F.col("check_in").alias("day"), F.lit(1).alias("a"), F.lit(0).alias("d"), F.lit(0).alias("h")),
                    F.struct(F.col("check_out").alias("day"), F.lit(0).alias("a"), F.lit(1).alias("d"), F.lit(0).alias("h")),
                ),
                F.transform(
                    night_dates("check_in", "check_out"),
                    lambda n: F.struct(n.alias("day"), F.lit(0).alias("a"), F.lit(0).alias("d"), F.lit(1).alias("h")),
                ),
            )
        ).alias("e")
    ).select("e.*").where(F.col("day").isNotNull())
    return events.groupBy("day").agg(
        F.sum("a").cast("long").alias("arrivals"),
        F.sum("d").cast("long").alias("departures"),
        F.sum("h").cast("long").alias("in_house"),
    )


def in_house_guests(rooms: DataFrame, reservations: DataFrame, day=AS_OF) -> DataFrame:
    """Front-desk list of stays in house on ``day``, unknown rooms included."""
    d = as_date(day)
    stays = (
        reservations.where((F.col("check_in") <= d) & (F.col("check_out") > d))
        .select("code", "room_code", "last_name", "first_name", "check_in", "check_out", "adults", "kids")
        .transform(one_per_code)
    )
    return stays.join(rooms.select("room_code", "room_name"), "room_code", "left").select(
        "code",
        "room_code",
        "room_name",
        "last_name",
        "first_name",
        "check_in",
        "check_out",
        "adults",
        "kids",
        F.datediff("check_out", d).alias("nights_left"),
    )


# The same results stated in DuckDB SQL, over tables registered under their
# own names; the tests compare the jobs above against it.

OCCUPIED_DAYS_SQL = """
WITH stays AS (
  SELECT DISTINCT code, room_code, check_in, check_out FROM reservations
  WHERE check_in IS NOT NULL AND check_out IS NOT NULL
)
SELECT room_code,
       CAST(sum(least(check_out, DATE '2024-06-01') - greatest(check_in, DATE '2024-06-01' - 180)) AS BIGINT)
         AS occupied_days
FROM stays WHERE check_out > DATE '2024-06-01' - 180
GROUP BY room_code
"""

ROOM_OVERVIEW_SQL = """
WITH stays AS (
  SELECT DISTINCT code, room_code, check_in, check_out FROM reservations
  WHERE check_in IS NOT NULL AND check_out IS NOT NULL
),
occ AS (
  SELECT room_code,
         sum(least(check_out, DATE '2024-06-01') - greatest(check_in, DATE '2024-06-01' - 180)) AS d
  FROM stays WHERE check_out > DATE '2024-06-01' - 180 GROUP BY room_code
),
nxt AS (
  SELECT room_code, min(check_in) AS n FROM stays WHERE check_out > DATE '2024-06-01' GROUP BY room_code
),
rec AS (
  SELECT room_code, max(check_out) - max(check_in) AS l FROM stays
  WHERE check_out <= DATE '2024-06-01' GROUP BY room_code
)
SELECT r.room_code, r.room_name, r.beds, r.bed_type, r.max_occ, r.base_price, r.decor,
       CAST(round(coalesce(occ.d, 0) / 180.0, 2) AS DOUBLE) AS popularity_score,
       coalesce(nxt.n, DATE '2024-06-01') AS next_available_checkin,
       CAST(coalesce(rec.l, 0) AS INTEGER) AS recent_stay_length
FROM rooms r
LEFT JOIN occ ON occ.room_code = r.room_code
LEFT JOIN nxt ON nxt.room_code = r.room_code
LEFT JOIN rec ON rec.room_code = r.room_code
ORDER BY popularity_score DESC, r.room_code
"""

POPULARITY_HISTORY_SQL = """
WITH stays AS (
  SELECT DISTINCT code, room_code, check_in, check_out FROM reservations
  WHERE check_in IS NOT NULL AND check_out IS NOT NULL
),
dates AS (
  SELECT CAST(d AS DATE) AS as_of
  FROM unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) t(d)
),
occ AS (
  SELECT dates.as_of, s.room_code,
         sum(least(s.check_out, dates.as_of) - greatest(s.check_in, dates.as_of - 180)) AS d
  FROM dates JOIN stays s ON s.check_out > dates.as_of - 180
  GROUP BY dates.as_of, s.room_code
)
SELECT dates.as_of, r.room_code, CAST(round(coalesce(occ.d, 0) / 180.0, 2) AS DOUBLE) AS popularity_score
FROM rooms r CROSS JOIN dates
LEFT JOIN occ ON occ.room_code = r.room_code AND occ.as_of = dates.as_of
"""

OCCUPANCY_BY_MONTH_SQL = """
WITH stays AS (
  SELECT DISTINCT code, room_code, check_in, check_out FROM reservations
  WHERE check_in IS NOT NULL AND check_out IS NOT NULL AND check_out > check_in
),
nights AS (
  SELECT s.room_code, CAST(n AS DATE) AS night
  FROM stays s, unnest(generate_series(s.check_in, s.check_out - 1, INTERVAL 1 DAY)) t(n)
  WHERE s.room_code IN (SELECT room_code FROM rooms)
),
per_month AS (
  SELECT room_code, CAST(date_trunc('month', night) AS DATE) AS month_start,
         count(*) AS stay_nights, count(DISTINCT night) AS occupied_nights
  FROM nights GROUP BY 1, 2
),
months AS (
  SELECT CAST(m AS DATE) AS month_start
  FROM unnest(generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) t(m)
)
SELECT r.room_code, months.month_start,
       CAST(coalesce(p.stay_nights, 0) AS BIGINT) AS stay_nights,
       CAST(coalesce(p.occupied_nights, 0) AS INTEGER) AS occupied_nights,
       coalesce(p.occupied_nights, 0) / CAST(day(last_day(months.month_start)) AS DOUBLE) AS occupancy
FROM rooms r CROSS JOIN months
LEFT JOIN per_month p ON p.room_code = r.room_code AND p.month_start = months.month_start
"""

FREE_ROOMS_BY_NIGHT_SQL = """
WITH stays AS (
  SELECT DISTINCT code, room_code, check_in, check_out FROM reservations
  WHERE check_in IS NOT NULL AND check_out IS NOT NULL
),
nights AS (
  SELECT CAST(n AS DATE) AS night
  FROM unnest(generate_series(DATE '2024-06-01', DATE '2024-08-31', INTERVAL 1 DAY)) t(n)
),
taken AS (
  SELECT nights.night, count(DISTINCT s.room_code) AS taken_rooms
  FROM nights JOIN stays s ON s.check_in <= nights.night AND nights.night < s.check_out
  WHERE s.room_code IN (SELECT room_code FROM rooms)
  GROUP BY nights.night
)
SELECT nights.night,
       CAST((SELECT count(*) FROM rooms) - coalesce(taken.taken_rooms, 0) AS BIGINT) AS free_rooms,
       CAST(coalesce(taken.taken_rooms, 0) AS BIGINT) AS taken_rooms
FROM nights LEFT JOIN taken ON taken.night = nights.night
"""

ROOM_CALENDAR_SQL = """
WITH stays AS (
  SELECT DISTINCT code, room_code, check_in, check_out, adults, kids FROM reservations
  WHERE check_in IS NOT NULL AND check_out IS NOT NULL
),
nights AS (
  SELECT CAST(n AS DATE) AS night
  FROM unnest(generate_series(DATE '2024-06-01', DATE '2024-08-31', INTERVAL 1 DAY)) t(n)
),
held AS (
  SELECT s.room_code, nights.night, count(*) AS stays,
         sum(coalesce(s.adults, 0) + coalesce(s.kids, 0)) AS guests, min(s.code) AS first_code
  FROM nights JOIN stays s ON s.check_in <= nights.night AND nights.night < s.check_out
  GROUP BY 1, 2
)
SELECT r.room_code, nights.night,
       CAST(coalesce(h.stays, 0) AS BIGINT) AS stays,
       CAST(coalesce(h.guests, 0) AS BIGINT) AS guests,
       h.first_code
FROM rooms r CROSS JOIN nights
LEFT JOIN held h ON h.room_code = r.room_code AND h.night = nights.night
"""

DAILY_ARRIVALS_DEPARTURES_SQL = """
WITH stays AS (SELECT DISTINCT code, check_in, check_out FROM reservations),
events AS (
  SELECT check_in AS day, 1 AS a, 0 AS d, 0 AS h FROM stays WHERE check_in IS NOT NULL
  UNION ALL
  SELECT check_out, 0, 1, 0 FROM stays WHERE check_out IS NOT NULL
  UNION ALL
  SELECT CAST(n AS DATE), 0, 0, 1
  FROM stays s, unnest(generate_series(s.check_in, s.check_out - 1, INTERVAL 1 DAY)) t(n)
  WHERE s.check_out > s.check_in
)
SELECT day, CAST(sum(a) AS BIGINT) AS arrivals, CAST(sum(d) AS BIGINT) AS departures,
       CAST(sum(h) AS BIGINT) AS in_house
FROM events GROUP BY day
"""

IN_HOUSE_GUESTS_SQL = """
WITH stays AS (
  SELECT DISTINCT code, room_code, last_name, first_name, check_in, check_out, adults, kids
  FROM reservations WHERE check_in <= DATE '2024-06-01' AND check_out > DATE '2024-06-01'
)
SELECT s.code, s.room_code, r.room_name, s.last_name, s.first_name, s.check_in, s.check_out,
       s.adults, s.kids, CAST(s.check_out - DATE '2024-06-01' AS INTEGER) AS nights_left
FROM stays s LEFT JOIN rooms r ON r.room_code = s.room_code
"""

ROOM_POPULARITY_SQL = """
WITH stays AS (
  SELECT DISTINCT code, room_code, check_in, check_out FROM reservations
  WHERE check_in IS NOT NULL AND check_out IS NOT NULL
),
occ AS (
  SELECT room_code,
         sum(least(check_out, DATE '2024-06-01') - greatest(check_in, DATE '2024-06-01' - 180)) AS d
  FROM stays WHERE check_out > DATE '2024-06-01' - 180 GROUP BY room_code
)
SELECT r.room_code, CAST(coalesce(occ.d, 0) AS BIGINT) AS occupied_days,
       CAST(round(coalesce(occ.d, 0) / 180.0, 2) AS DOUBLE) AS popularity_score
FROM rooms r LEFT JOIN occ ON occ.room_code = r.room_code
"""

NEXT_AVAILABLE_CHECKIN_SQL = """
SELECT r.room_code, coalesce(min(v.check_in), DATE '2024-06-01') AS next_available_checkin
FROM rooms r LEFT JOIN reservations v
  ON v.room_code = r.room_code AND v.check_in IS NOT NULL AND v.check_out > DATE '2024-06-01'
GROUP BY r.room_code
"""

RECENT_STAY_LENGTH_SQL = """
SELECT r.room_code, CAST(coalesce(max(v.check_out) - max(v.check_in), 0) AS INTEGER) AS recent_stay_length
FROM rooms r LEFT JOIN reservations v
  ON v.room_code = r.room_code AND v.check_in IS NOT NULL AND v.check_out IS NOT NULL
 AND v.check_out <= DATE '2024-06-01'
GROUP BY r.room_code
"""
