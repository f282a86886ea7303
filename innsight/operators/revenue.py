"""Revenue by room, month and year.

Revenue follows the long-standing reporting rule: a stay belongs to the
year of its check-in, only its nights inside that year count, and ``rate``
is added once per night (a null rate adds 0).  Note that bookings made by
:func:`innsight.operators.bookings.book_reservations` store the whole stay's
price in ``rate``; this report still multiplies it by the nights, exactly as
the report has always done.

Stays are split per month they touch, not per night: the nights of a stay
inside a month are computed in closed form, so a months-long stay costs a
handful of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.stays import month_starts, night_dates, nights_in_range, one_per_code
from innsight.functions.text import tidy

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
REVENUE_TYPE = "decimal(22,2)"


def _year_bounds(year: int):
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def year_stays(reservations: DataFrame, year: int) -> DataFrame:
    """Distinct stays checking in during ``year`` with a known check-out."""
    lo, hi = _year_bounds(year)
    return (
        reservations.where(
            (F.col("check_in") >= F.lit(lo)) & (F.col("check_in") < F.lit(hi)) & F.col("check_out").isNotNull()
        )
        .select("code", "room_code", "check_in", "check_out", "rate")
        .transform(one_per_code)
    )


def stay_nights(reservations: DataFrame, year: int) -> DataFrame:
    """One row per night spent in ``year`` by stays checking in during ``year``."""
    _, hi = _year_bounds(year)
    return year_stays(reservations, year).select(
        "code",
        "room_code",
        F.explode(night_dates("check_in", F.least("check_out", F.lit(hi)))).alias("night"),
        "rate",
    )


def _stay_months(stays: DataFrame, year_end, outer: bool = False) -> DataFrame:
    """Each stay once per month it has nights in before ``year_end``, with its amount."""
    stop = F.least("check_out", year_end) if year_end is not None else F.col("check_out")
    months = month_starts("check_in", F.date_sub(stop, 1))
    explode = F.explode_outer if outer else F.explode
    split = stays.select("*", explode(F.when(stop > F.col("check_in"), months)).alias("month_start"))
    nights = nights_in_range("check_in", stop, "month_start", F.add_months("month_start", 1))
    return split.withColumn("nights", nights).withColumn(
        "amount", F.coalesce("rate", F.lit(0)).cast("decimal(12,2)") * F.col("nights").cast("decimal(10,0)")
    )


def _room_month_columns(reservations: DataFrame, year: int) -> DataFrame:
    """``room_code`` plus twelve exact monthly sums (null when no nights)."""
    _, hi = _year_bounds(year)
    parts = _stay_months(year_stays(reservations, year), F.lit(hi), outer=True)
    month_no = F.month("month_start")
    return parts.groupBy("room_code").agg(
        *[F.sum(F.when(month_no == i + 1, F.col("amount"))).alias(m) for i, m in enumerate(MONTHS)]
    )


def monthly_revenue(reservations: DataFrame, year: int) -> DataFrame:
    """Exact revenue per room code and month 1..12, zero-filled, long form."""
    wide = _room_month_columns(reservations, year)
    stacked = ", ".join(f"{i + 1}, {m}" for i, m in enumerate(MONTHS))
    return wide.selectExpr("room_code", f"stack(12, {stacked}) AS (month, revenue)").select(
        "room_code",
        F.col("month").cast("int").alias("month"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
    )


def revenue_report(reservations: DataFrame, year: int) -> DataFrame:
    """One row per room with a check-in in ``year``: ``jan``..``dec`` and ``total``.

    Each cell is rounded half to even to whole units; the total is the
    unrounded year sum rounded the same way, so cells need not add up to it.
    """
    wide = _room_month_columns(reservations, year)
    zero = F.lit(0).cast(REVENUE_TYPE)
    cells = [F.coalesce(F.col(m), zero) for m in MONTHS]
    total = cells[0]
    for c in cells[1:]:
        total = total + c
    return wide.select(
        "room_code",
        *[F.bround(c, 0).cast("long").alias(m) for c, m in zip(cells, MONTHS)],
        F.bround(total, 0).cast("long").alias("total"),
    )


def room_year_revenue(reservations: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Exact revenue per room code and check-in year (nights inside that year only)."""
    lo, _ = _year_bounds(first_year)
    _, hi = _year_bounds(last_year)
    stays = (
        reservations.where((F.col("check_in") >= F.lit(lo)) & (F.col("check_in") < F.lit(hi)) & F.col("check_out").isNotNull())
        .select("code", "room_code", "check_in", "check_out", "rate")
        .transform(one_per_code)
    )
    year = F.year("check_in")
    year_end = F.make_date(year + 1, F.lit(1), F.lit(1))
    nights = F.greatest(F.datediff(F.least("check_out", year_end), "check_in"), F.lit(0))
    amount = F.coalesce("rate", F.lit(0)).cast("decimal(12,2)") * nights.cast("decimal(10,0)")
    return stays.groupBy("room_code", year.alias("year")).agg(F.sum(amount).cast(REVENUE_TYPE).alias("revenue"))


def revenue_year_over_year(reservations: DataFrame, first_year: int = 2021, last_year: int = 2025) -> DataFrame:
    """Per room and year, revenue and the change from the year before.

    ``change`` is null when the room has no revenue row for the previous
    year or the year is the first one reported.  The window holds at most
    one row per year for a room, so it stays small whatever the skew.
    """
    per_year = room_year_revenue(reservations, first_year, last_year)
    w = Window.partitionBy("room_code").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_rev = F.lag("revenue").over(w)
    return per_year.select(
        "room_code",
        F.col("year").cast("int").alias("year"),
        "revenue",
        F.when((prev_year == F.col("year") - 1) & (F.col("year") > first_year), F.col("revenue") - prev_rev)
        .cast(REVENUE_TYPE)
        .alias("change"),
    )


def top_rooms_by_revenue(reservations: DataFrame, year: int, k: int = 10) -> DataFrame:
    """The ``k`` room codes with the highest unrounded revenue in ``year``.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``k``), so only ``k`` rows per task reach the final ranking.
    """
    totals = room_year_revenue(reservations, year, year)
    top = totals.orderBy(F.desc("revenue"), "room_code").limit(k)
    w = Window.orderBy(F.desc("revenue"), "room_code")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "room_code", "revenue")


def revenue_by_room_kind(rooms: DataFrame, reservations: DataFrame, year: int) -> DataFrame:
    """Exact revenue per tidied bed type, decor and month for ``year``."""
    _, hi = _year_bounds(year)
    parts = _stay_months(year_stays(reservations, year), F.lit(hi)).where(F.col("nights") > 0)
    kinds = rooms.select("room_code", tidy("bed_type").alias("bed_type"), tidy("decor").alias("decor"))
    return (
        parts.join(kinds, "room_code")
        .groupBy("bed_type", "decor", F.month("month_start").cast("int").alias("month"))
        .agg(F.sum("amount").cast(REVENUE_TYPE).alias("revenue"))
    )


def daily_rate_and_revpar(rooms: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per month: nights sold, revenue, average daily rate and revenue per available room-night."""
    stays = (
        reservations.where(F.col("check_in").isNotNull() & F.col("check_out").isNotNull())
        .select("code", "room_code", "check_in", "check_out", "rate")
        .transform(one_per_code)
        .join(rooms.select("room_code"), "room_code", "left_semi")
    )
    parts = _stay_months(stays, None).where(F.col("nights") > 0)
    n_rooms = rooms.select(F.count(F.lit(1))).scalar()
    per_month = parts.groupBy("month_start").agg(
        F.sum("nights").cast("long").alias("sold_nights"),
        F.sum("amount").cast(REVENUE_TYPE).alias("revenue"),
    )
    days = F.dayofmonth(F.last_day("month_start"))
    return per_month.select(
        "month_start",
        "sold_nights",
        "revenue",
        (F.col("revenue").cast("double") / F.col("sold_nights")).alias("avg_daily_rate"),
        (F.col("revenue").cast("double") / (n_rooms * days)).alias("revpar"),
    )


# The same results stated in DuckDB SQL for the reports above.

_YEAR_NIGHTS = """
WITH stays AS (
  SELECT DISTINCT code, room_code, check_in, check_out, rate FROM reservations
  WHERE check_in >= DATE '{y}-01-01' AND check_in < DATE '{y1}-01-01' AND check_out IS NOT NULL
),
nights AS (
  SELECT s.code, s.room_code, CAST(n AS DATE) AS night, s.rate
  FROM stays s, unnest(generate_series(s.check_in, least(s.check_out, DATE '{y1}-01-01') - 1, INTERVAL 1 DAY)) t(n)
  WHERE least(s.check_out, DATE '{y1}-01-01') > s.check_in
)
"""

STAY_NIGHTS_SQL = _YEAR_NIGHTS.format(y=2024, y1=2025) + "SELECT code, room_code, night, rate FROM nights"

MONTHLY_REVENUE_SQL = _YEAR_NIGHTS.format(y=2024, y1=2025) + """
, sums AS (
  SELECT room_code, month(night) AS m, sum(coalesce(rate, 0)) AS revenue FROM nights GROUP BY 1, 2
)
SELECT r.room_code, CAST(m.m AS INTEGER) AS month, CAST(coalesce(s.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT room_code FROM stays) r
CROSS JOIN (SELECT unnest(range(1, 13)) AS m) m
LEFT JOIN sums s ON s.room_code IS NOT DISTINCT FROM r.room_code AND s.m = m.m
"""

REVENUE_REPORT_SQL = _YEAR_NIGHTS.format(y=2024, y1=2025) + """
, sums AS (
  SELECT room_code, month(night) AS m, sum(coalesce(rate, 0)) AS revenue FROM nights GROUP BY 1, 2
),
cells AS (
  SELECT r.room_code, m.m, coalesce(s.revenue, 0) AS revenue
  FROM (SELECT DISTINCT room_code FROM stays) r
  CROSS JOIN (SELECT unnest(range(1, 13)) AS m) m
  LEFT JOIN sums s ON s.room_code IS NOT DISTINCT FROM r.room_code AND s.m = m.m
)
SELECT room_code,
""" + ",\n".join(
    f"  CAST(round_even(sum(CASE WHEN m = {i + 1} THEN revenue END), 0) AS BIGINT) AS {name}"
    for i, name in enumerate(MONTHS)
) + """,
  CAST(round_even(sum(revenue), 0) AS BIGINT) AS total
FROM cells GROUP BY room_code
"""

REVENUE_BY_ROOM_KIND_SQL = _YEAR_NIGHTS.format(y=2024, y1=2025) + """
SELECT lower(trim(r.bed_type)) AS bed_type, lower(trim(r.decor)) AS decor,
       CAST(month(n.night) AS INTEGER) AS month, CAST(sum(coalesce(n.rate, 0)) AS DECIMAL(22,2)) AS revenue
FROM nights n JOIN rooms r ON r.room_code = n.room_code
GROUP BY 1, 2, 3
"""

_YEARLY = """
WITH stays AS (
  SELECT DISTINCT code, room_code, check_in, check_out, rate FROM reservations
  WHERE check_in >= DATE '2021-01-01' AND check_in < DATE '2026-01-01' AND check_out IS NOT NULL
),
yearly AS (
  SELECT room_code, year(check_in) AS y,
         sum(coalesce(rate, 0) * greatest(least(check_out, make_date(year(check_in) + 1, 1, 1)) - check_in, 0)) AS revenue
  FROM stays GROUP BY 1, 2
)
"""

REVENUE_YEAR_OVER_YEAR_SQL = _YEARLY + """
SELECT a.room_code, CAST(a.y AS INTEGER) AS year, CAST(a.revenue AS DECIMAL(22,2)) AS revenue,
       CAST(CASE WHEN a.y > 2021 THEN a.revenue - b.revenue END AS DECIMAL(22,2)) AS change
FROM yearly a LEFT JOIN yearly b ON b.room_code IS NOT DISTINCT FROM a.room_code AND b.y = a.y - 1
"""

TOP_ROOMS_BY_REVENUE_SQL = _YEARLY + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, room_code) AS INTEGER) AS rank, room_code,
       CAST(revenue AS DECIMAL(22,2)) AS revenue
FROM yearly WHERE y = 2024 ORDER BY revenue DESC, room_code LIMIT 10
"""

DAILY_RATE_AND_REVPAR_SQL = """
WITH stays AS (
  SELECT DISTINCT code, room_code, check_in, check_out, rate FROM reservations
  WHERE check_in IS NOT NULL AND check_out IS NOT NULL AND check_out > check_in
    AND room_code IN (SELECT room_code FROM rooms)
),
nights AS (
  SELECT CAST(date_trunc('month', CAST(n AS DATE)) AS DATE) AS month_start, s.rate
  FROM stays s, unnest(generate_series(s.check_in, s.check_out - 1, INTERVAL 1 DAY)) t(n)
)
SELECT month_start, CAST(count(*) AS BIGINT) AS sold_nights,
       CAST(sum(coalesce(rate, 0)) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(coalesce(rate, 0)) AS DOUBLE) / count(*) AS avg_daily_rate,
       CAST(sum(coalesce(rate, 0)) AS DOUBLE)
         / ((SELECT count(*) FROM rooms) * day(last_day(month_start))) AS revpar
FROM nights GROUP BY month_start
"""
