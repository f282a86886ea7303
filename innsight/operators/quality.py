"""Data-quality reports on reservations.

These find the dirt the intake keeps: repeated rows, unknown rooms, broken
dates, over-full rooms, double bookings, odd rates and stays entered late.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.scans import scan_before, sliding_median
from innsight.functions.stays import dated_stays, distinct_stays, month_starts, night_dates, part_count
from innsight.functions.text import trimmed
from innsight.session import ensure_checkpoint_dir

# Groups of rooms and months that a task looks at one after another, so that it holds few stays at once.
PARTS_PER_TASK = 4


def _valid_stays(reservations: DataFrame, *columns: str) -> DataFrame:
    return dated_stays(reservations, "room_code", *columns).where(F.col("check_out") > F.col("check_in"))


def _monthly_clashes(table: pa.Table) -> pa.Table:
    """Stays of whole (room, month) groups with the clashes that begin in that month, if any."""
    code, month, start, stop = (table.column(c).to_numpy().astype(np.int64) for c in ("code", "month", "start", "stop"))
    room = table.column("room_code").combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    order = np.lexsort((code, month, room))
    code, month, start, stop, room = (x[order] for x in (code, month, start, stop, room))
    fresh = np.ones(len(code), bool)  # copies of a reservation lie side by side
    fresh[1:] = (code[1:] != code[:-1]) | (month[1:] != month[:-1]) | (room[1:] != room[:-1])
    order, month, start, stop, room = (x[fresh] for x in (order, month, start, stop, room))
    opens = np.ones(len(month), bool)
    opens[1:] = (month[1:] != month[:-1]) | (room[1:] != room[:-1])
    group = np.cumsum(opens) << 32
    starts, stops = np.sort(group + start), np.sort(group + stop)
    begun = np.searchsorted(starts, group + stop)
    here = begun - np.searchsorted(stops, group + start, side="right") - 1
    later = begun - np.searchsorted(starts, group + month)
    clashes = np.where(start >= month, here, later)
    found = clashes > 0
    return table.select(["code", "room_code", "check_in", "check_out"]).take(pa.array(order[found])).append_column(
        "clashes", pa.array(clashes[found]))


def double_bookings(reservations: DataFrame) -> DataFrame:
    """Stays sharing their room with another stay on some night.

    ``clashes`` is counted without pairing stays.  Every stay goes to the months
    it touches, and a clash counts in the month of the later check-in.  There a
    stay ``[i, o)`` clashes with (check-ins before ``o``) - (check-outs on or
    before ``i``) - 1 others, or, if it began in an earlier month, with the
    month's check-ins before ``o``.  So stays are shuffled once, copies
    included, and the busiest room is spread over its months.  ``first_clash`` is
    the smallest other code holding one of the stay's nights, read from the
    two smallest codes of each (room, night), which a partial top-2 keeps
    small before any shuffle.
    """
    stays = reservations.where("check_in < check_out and room_code is not null").select(
        "code", "room_code", "check_in", "check_out", F.unix_date("check_in").alias("start"), F.unix_date("check_out").alias("stop"),
        F.explode(month_starts("check_in", F.date_sub("check_out", 1))).alias("month"))
    parts = part_count(reservations)
    months = stays.withColumn("month", F.unix_date("month")).withColumn(
        "part", F.pmod(F.xxhash64("room_code", "month"), F.lit(parts * PARTS_PER_TASK)))
    counted = months.repartition(parts, "part").groupBy("part").applyInArrow(
        _monthly_clashes, "code long, room_code string, check_in date, check_out date, clashes long",
    ).groupBy("code", "room_code", "check_in", "check_out").agg(F.sum("clashes").alias("clashes"))
    ensure_checkpoint_dir(reservations.sparkSession)
    counted = counted.checkpoint(eager=True)
    # a stay without clashes holds its nights alone, so only clashing stays
    # can share a night: the night-level pass is limited to them
    nights = counted.select("code", "room_code", F.explode(night_dates("check_in", "check_out")).alias("night"))
    lowest = Window.partitionBy("room_code", "night").orderBy("code")
    lows = (
        nights.withColumn("_r", F.row_number().over(lowest))
        .where(F.col("_r") <= 2)
        .groupBy("room_code", "night")
        .agg(F.min("code").alias("m1"), F.max("code").alias("m2"), F.count(F.lit(1)).alias("k"))
        .where(F.col("k") == 2)
    )
    first = (
        nights.join(lows, ["room_code", "night"])
        .select("code", F.when(F.col("m1") == F.col("code"), F.col("m2")).otherwise(F.col("m1")).alias("other"))
        .groupBy("code")
        .agg(F.min("other").alias("first_clash"))
    )
    return counted.join(first, "code").select("code", "room_code", "clashes", "first_clash")


def overbooked_nights(rooms: DataFrame, reservations: DataFrame) -> DataFrame:
    """Room nights where the guests staying exceed the room's maximum occupancy."""
    stays = dated_stays(reservations, "room_code", "adults", "kids")
    guests = F.coalesce("adults", F.lit(0)) + F.coalesce("kids", F.lit(0))
    per_night = (
        stays.select("room_code", guests.alias("g"), F.explode(night_dates("check_in", "check_out")).alias("night"))
        .groupBy("room_code", "night")
        .agg(F.sum("g").cast("long").alias("guests"), F.count(F.lit(1)).alias("stays"))
    )
    caps = rooms.select("room_code", "max_occ").where(F.col("max_occ").isNotNull())
    return per_night.join(caps, "room_code").where(F.col("guests") > F.col("max_occ")).select(
        "room_code", "night", "guests", "max_occ", "stays"
    )


def capacity_violations(rooms: DataFrame, reservations: DataFrame) -> DataFrame:
    """Reservations whose party alone is larger than the room allows."""
    stays = distinct_stays(reservations, "room_code", "adults", "kids")
    return (
        stays.join(rooms.select("room_code", "max_occ"), "room_code")
        .where(F.col("adults").isNotNull() & F.col("kids").isNotNull() & F.col("max_occ").isNotNull())
        .withColumn("guests", (F.col("adults") + F.col("kids")).cast("int"))
        .where(F.col("guests") > F.col("max_occ"))
        .select("code", "room_code", "guests", "max_occ")
    )


def normalized_room_code(c):
    return F.upper(trimmed(c))


def orphan_reservations(rooms: DataFrame, reservations: DataFrame) -> DataFrame:
    """Reservations naming no room exactly, with the room they most likely meant."""
    stays = distinct_stays(reservations, "room_code").join(rooms.select("room_code"), "room_code", "left_anti")
    guesses = rooms.groupBy(normalized_room_code("room_code").alias("_norm")).agg(F.min("room_code").alias("likely_room"))
    return stays.join(guesses, normalized_room_code(stays["room_code"]) == guesses["_norm"], "left").select(
        "code", "room_code", "likely_room"
    )


def stay_problem(check_in="check_in", check_out="check_out"):
    i, o = F.col(check_in), F.col(check_out)
    return (
        F.when(i.isNull() | o.isNull(), "missing_date")
        .when(o < i, "inverted")
        .when(o == i, "zero_nights")
    )


def invalid_stays(reservations: DataFrame) -> DataFrame:
    """Reservations whose dates cannot describe a stay.

    Copies have the same dates, so only the few rows with a problem are de-duplicated.
    """
    return distinct_stays(reservations.withColumn("problem", stay_problem()).where(F.col("problem").isNotNull()), "check_in", "check_out", "problem")


def repeated_reservations(reservations: DataFrame) -> DataFrame:
    """Codes delivered in more than one row, with their number of copies."""
    return (
        reservations.groupBy("code")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def rate_outliers(rooms: DataFrame, reservations: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Stays whose nightly rate is below ``low`` or above ``high`` times the list price."""
    stays = distinct_stays(reservations, "room_code", "rate").where(F.col("rate").isNotNull())
    priced = stays.join(rooms.select("room_code", "base_price").where(F.col("base_price") > 0), "room_code")
    out = (F.col("rate") < F.col("base_price") * F.lit(low)) | (F.col("rate") > F.col("base_price") * F.lit(high))
    return priced.where(out).select(
        "code", "room_code", "rate", "base_price",
        (F.col("rate").cast("double") / F.col("base_price").cast("double")).alias("ratio"),
    )


def late_entered_stays(reservations: DataFrame, neighbours: int = 50, max_days: int = 30) -> DataFrame:
    """Stays whose check-in lies far before those of the codes booked around them.

    reference_date is the median check-in of the ``neighbours`` codes just
    before and just after (the lower middle for an even count); a stay is
    reported when its check-in is more than ``max_days`` earlier.
    """
    stays = distinct_stays(reservations, "check_in").where(F.col("check_in").isNotNull())
    with_days = stays.withColumn("_d", F.unix_date("check_in"))
    near = sliding_median(with_days, "code", "_d", neighbours, neighbours)
    ref = near.withColumn("reference_date", F.date_from_unix_date("median"))
    return ref.where(F.datediff("reference_date", "check_in") > max_days).select("code", "check_in", "reference_date")


def gaps_between_stays(reservations: DataFrame) -> DataFrame:
    """Idle nights between each stay and the latest check-out of the room's earlier stays.

    Negative when stays overlap.  The running maximum is a distributed scan
    (:func:`innsight.functions.scans.scan_before`), so a room holding a
    large share of all stays is split across tasks.
    """
    stays = _valid_stays(reservations)
    scanned = scan_before(stays, ["room_code"], ["check_in", "code"], max_of={"latest_out": "check_out"})
    return scanned.where(F.col("latest_out").isNotNull()).select(
        "room_code", "code", F.datediff("check_in", "latest_out").alias("gap_nights")
    )


def party_mix_by_bed_type(rooms: DataFrame, reservations: DataFrame) -> DataFrame:
    """Stays per (tidied bed type, adults, kids)."""
    stays = distinct_stays(reservations, "room_code", "adults", "kids")
    return (
        stays.join(rooms.select("room_code", F.lower(F.trim("bed_type")).alias("bed_type")), "room_code")
        .groupBy("bed_type", "adults", "kids")
        .agg(F.count(F.lit(1)).alias("stays"))
    )


def stay_length_distribution(rooms: DataFrame, reservations: DataFrame) -> DataFrame:
    """Stays per (tidied decor, nights)."""
    stays = dated_stays(reservations, "room_code")
    return (
        stays.join(rooms.select("room_code", F.lower(F.trim("decor")).alias("decor")), "room_code")
        .groupBy("decor", F.datediff("check_out", "check_in").alias("nights"))
        .agg(F.count(F.lit(1)).alias("stays"))
    )


def request_lead_times(requests: DataFrame) -> DataFrame:
    """Lead time from request (UTC day) to first night, per month of arrival."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("submitted_at") / 86400).cast("int"))
    lead = F.datediff("begin_date", utc_day)
    return (
        requests.where(F.col("begin_date").isNotNull())
        .withColumn("lead_days", lead)
        .groupBy(F.trunc("begin_date", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("lead_days").cast("int").alias("min_lead"),
            F.max("lead_days").cast("int").alias("max_lead"),
            F.avg("lead_days").alias("avg_lead"),
        )
    )


# The same results stated in DuckDB SQL.

_DISTINCT = "SELECT DISTINCT code, room_code, check_in, check_out, rate, adults, kids FROM reservations"

DOUBLE_BOOKINGS_SQL = f"""
WITH s AS ({_DISTINCT} WHERE check_in IS NOT NULL AND check_out IS NOT NULL AND check_out > check_in)
SELECT a.code, a.room_code, CAST(count(*) AS BIGINT) AS clashes, min(b.code) AS first_clash
FROM s a JOIN s b ON a.room_code = b.room_code AND a.code <> b.code
 AND a.check_in < b.check_out AND b.check_in < a.check_out
GROUP BY a.code, a.room_code
"""

OVERBOOKED_NIGHTS_SQL = f"""
WITH s AS ({_DISTINCT} WHERE check_in IS NOT NULL AND check_out IS NOT NULL AND check_out > check_in),
n AS (
  SELECT s.room_code, CAST(d AS DATE) AS night, coalesce(s.adults, 0) + coalesce(s.kids, 0) AS g
  FROM s, unnest(generate_series(s.check_in, s.check_out - 1, INTERVAL 1 DAY)) t(d)
),
per AS (SELECT room_code, night, sum(g) AS guests, count(*) AS stays FROM n GROUP BY 1, 2)
SELECT p.room_code, p.night, CAST(p.guests AS BIGINT) AS guests, r.max_occ, CAST(p.stays AS BIGINT) AS stays
FROM per p JOIN rooms r ON r.room_code = p.room_code
WHERE r.max_occ IS NOT NULL AND p.guests > r.max_occ
"""

CAPACITY_VIOLATIONS_SQL = f"""
WITH s AS ({_DISTINCT})
SELECT s.code, s.room_code, CAST(s.adults + s.kids AS INTEGER) AS guests, r.max_occ
FROM s JOIN rooms r ON r.room_code = s.room_code
WHERE s.adults IS NOT NULL AND s.kids IS NOT NULL AND r.max_occ IS NOT NULL AND s.adults + s.kids > r.max_occ
"""

ORPHAN_RESERVATIONS_SQL = f"""
WITH s AS ({_DISTINCT}),
g AS (SELECT upper(trim(room_code, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS norm, min(room_code) AS likely_room FROM rooms GROUP BY 1)
SELECT s.code, s.room_code, g.likely_room
FROM s LEFT JOIN g ON g.norm = upper(trim(s.room_code, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
WHERE s.room_code IS NULL OR s.room_code NOT IN (SELECT room_code FROM rooms)
"""

INVALID_STAYS_SQL = f"""
WITH s AS ({_DISTINCT}),
p AS (
  SELECT code, check_in, check_out,
         CASE WHEN check_in IS NULL OR check_out IS NULL THEN 'missing_date'
              WHEN check_out < check_in THEN 'inverted'
              WHEN check_out = check_in THEN 'zero_nights' END AS problem
  FROM s
)
SELECT * FROM p WHERE problem IS NOT NULL
"""

REPEATED_RESERVATIONS_SQL = """
SELECT code, CAST(count(*) AS BIGINT) AS copies FROM reservations GROUP BY code HAVING count(*) > 1
"""

RATE_OUTLIERS_SQL = f"""
WITH s AS ({_DISTINCT})
SELECT s.code, s.room_code, s.rate, r.base_price, CAST(s.rate AS DOUBLE) / CAST(r.base_price AS DOUBLE) AS ratio
FROM s JOIN rooms r ON r.room_code = s.room_code
WHERE r.base_price > 0 AND s.rate IS NOT NULL AND (s.rate < r.base_price * 0.5 OR s.rate > r.base_price * 2)
"""

LATE_ENTERED_STAYS_SQL = """
WITH s AS (SELECT DISTINCT code, check_in FROM reservations WHERE check_in IS NOT NULL),
o AS (SELECT code, check_in, row_number() OVER (ORDER BY code) AS pos FROM s),
r AS (
  SELECT a.code, a.check_in,
         list_sort(list(b.check_in)) AS near
  FROM o a JOIN o b ON b.pos BETWEEN a.pos - 50 AND a.pos + 50 AND b.pos <> a.pos
  GROUP BY a.code, a.check_in
),
m AS (SELECT code, check_in, near[CAST((len(near) + 1) // 2 AS INTEGER)] AS reference_date FROM r)
SELECT code, check_in, reference_date FROM m WHERE reference_date - check_in > 30
"""

GAPS_BETWEEN_STAYS_SQL = f"""
WITH s AS ({_DISTINCT} WHERE check_in IS NOT NULL AND check_out IS NOT NULL AND check_out > check_in),
g AS (
  SELECT room_code, code, check_in,
         max(check_out) OVER (PARTITION BY room_code ORDER BY check_in, code
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_out
  FROM s
)
SELECT room_code, code, CAST(check_in - latest_out AS INTEGER) AS gap_nights FROM g WHERE latest_out IS NOT NULL
"""

PARTY_MIX_BY_BED_TYPE_SQL = f"""
WITH s AS ({_DISTINCT})
SELECT lower(trim(r.bed_type)) AS bed_type, s.adults, s.kids, CAST(count(*) AS BIGINT) AS stays
FROM s JOIN rooms r ON r.room_code = s.room_code GROUP BY 1, 2, 3
"""

STAY_LENGTH_DISTRIBUTION_SQL = f"""
WITH s AS ({_DISTINCT} WHERE check_in IS NOT NULL AND check_out IS NOT NULL)
SELECT lower(trim(r.decor)) AS decor, CAST(s.check_out - s.check_in AS INTEGER) AS nights,
       CAST(count(*) AS BIGINT) AS stays
FROM s JOIN rooms r ON r.room_code = s.room_code GROUP BY 1, 2
"""

REQUEST_LEAD_TIMES_SQL = """
WITH q AS (
  SELECT begin_date, begin_date - CAST(timezone('UTC', submitted_at) AS DATE) AS lead_days
  FROM requests WHERE begin_date IS NOT NULL
)
SELECT CAST(date_trunc('month', begin_date) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS requests,
       CAST(min(lead_days) AS INTEGER) AS min_lead, CAST(max(lead_days) AS INTEGER) AS max_lead,
       avg(lead_days) AS avg_lead
FROM q GROUP BY 1
"""
