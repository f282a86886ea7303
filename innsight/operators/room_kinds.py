"""Rooms compared by kind: tidied decor and bed type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.stays import as_date, night_dates
from innsight.operators import occupancy, revenue


def nights_occupied(reservations: DataFrame, first, stop) -> DataFrame:
    """Per room code, how many nights from ``first`` until before ``stop`` have at least one stay."""
    first, stop = as_date(first), as_date(stop)
    stays = reservations.where((F.col("check_in") < stop) & (F.col("check_out") > first))
    nights = night_dates(F.greatest("check_in", first), F.least("check_out", stop))
    # distinct before the count: tasks reduce their stays to room-nights before anything is shuffled
    return stays.select("room_code", F.explode(nights).alias("night")).distinct().groupBy("room_code").agg(
        F.count(F.lit(1)).alias("nights"))


def room_overview_by_decor(
    rooms: DataFrame, reservations: DataFrame, as_of=occupancy.AS_OF, window_days: int = occupancy.WINDOW_DAYS,
    year: int = 2024,
) -> DataFrame:
    """Popularity, occupancy and one year's revenue per decor and bed type.

    Both are trimmed and lower-cased; null is a kind of its own.
    ``popularity`` adds up stay days as the room overview does, so
    overlapping stays count twice; ``occupancy`` is the share of nights with
    a guest.  Both refer to the ``window_days`` before ``as_of`` and to all
    rooms of the kind.  ``revenue`` covers nights in ``year`` of stays that
    begin in it.
    """
    as_of = as_date(as_of)
    kinds = rooms.select("room_code", *[F.lower(F.trim(F.col(c))).alias(c) for c in ("decor", "bed_type")])
    days = occupancy.occupied_days(reservations, as_of, window_days)
    nights = nights_occupied(reservations, F.date_sub(as_of, window_days), as_of)
    earned = revenue.room_year_revenue(reservations, year, year).select("room_code", "revenue")
    measured = kinds.join(days, "room_code", "left").join(nights, "room_code", "left").join(earned, "room_code", "left")
    room_days = F.count(F.lit(1)) * window_days

    def share(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("double") / room_days

    return measured.groupBy("decor", "bed_type").agg(
        F.count(F.lit(1)).alias("rooms"),
        share("occupied_days").alias("popularity"),
        share("nights").alias("occupancy"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(revenue.REVENUE_TYPE).alias("revenue"),
    )


# The same result stated in DuckDB SQL, with every night listed.

ROOM_OVERVIEW_BY_DECOR_SQL = """
WITH s AS (
  SELECT DISTINCT code, room_code, check_in, check_out, rate FROM reservations
  WHERE check_in IS NOT NULL AND check_out IS NOT NULL
),
days AS (
  SELECT room_code, sum(least(check_out, DATE '2024-06-01') - greatest(check_in, DATE '2024-06-01' - 180)) AS days
  FROM s WHERE check_out > DATE '2024-06-01' - 180 GROUP BY 1
),
every_night AS (
  SELECT room_code, check_in, rate, CAST(d AS DATE) AS night
  FROM s, unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) t(d) WHERE check_out > check_in
),
nights AS (
  SELECT room_code, count(DISTINCT night) AS nights FROM every_night
  WHERE night >= DATE '2024-06-01' - 180 AND night < DATE '2024-06-01' GROUP BY 1
),
earned AS (
  SELECT room_code, sum(coalesce(rate, 0)) AS revenue FROM every_night
  WHERE year(check_in) = 2024 AND year(night) = 2024 GROUP BY 1
)
SELECT lower(trim(decor, ' ')) AS decor, lower(trim(bed_type, ' ')) AS bed_type, count(*) AS rooms,
       CAST(coalesce(sum(days), 0) AS DOUBLE) / (180 * count(*)) AS popularity,
       CAST(coalesce(sum(nights), 0) AS DOUBLE) / (180 * count(*)) AS occupancy,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS revenue
FROM rooms LEFT JOIN days USING (room_code) LEFT JOIN nights USING (room_code) LEFT JOIN earned USING (room_code)
GROUP BY 1, 2
"""
