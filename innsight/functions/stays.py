"""Column expressions over half-open stay intervals ``[check_in, check_out)``.

The checkout day is not a night.  Everything here is a built-in Spark
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Width, in days, of the buckets used to turn interval overlap into an
# equi-join key.  A week keeps both sides' fan-out small for typical stays.
BUCKET_DAYS = 7
# Most reservations, on average, that one task holds in memory to drop copies.
ROWS_PER_PART = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def blocks(check_in, check_out, begin, end) -> Column:
    """Whether the stay ``[check_in, check_out)`` blocks a request ``[begin, end)``.

    Three tests, any of which blocks: the request's first night falls in the
    stay (``i <= b < o``), its departure falls in the stay (``i < e <= o``),
    or the stay lies inside the request (``b <= i`` and ``o <= e``).  For
    ordinary ranges this is plain overlap, so back-to-back stays do not
    block; for zero-night or inverted ranges it blocks as the three tests
    say.  Null dates never block.
    """
    i, o, b, e = col(check_in), col(check_out), col(begin), col(end)
    return ((i <= b) & (b < o)) | ((i < e) & (e <= o)) | ((b <= i) & (o <= e))


def span_low(a, b) -> Column:
    """First day of the closed span covering two dates, whatever their order."""
    a, b = col(a), col(b)
    return F.when(a <= b, a).otherwise(b)


def span_high(a, b) -> Column:
    a, b = col(a), col(b)
    return F.when(a <= b, b).otherwise(a)


def bucket_of(day) -> Column:
    """Index of the ``BUCKET_DAYS``-wide bucket holding ``day``."""
    return F.floor(F.unix_date(col(day)) / BUCKET_DAYS).cast("long")


def span_buckets(a, b) -> Column:
    """Array of bucket indexes covering the closed span between two dates.

    Any stay that blocks a request shares at least one day of its closed
    span with the request's closed span (each of the three tests names such
    a day), so joining both sides on a shared bucket finds every blocking
    pair.  A pair sharing several buckets is kept only in the first one
    (see :func:`first_shared_bucket`).
    """
    return F.sequence(bucket_of(span_low(a, b)), bucket_of(span_high(a, b)))


def first_shared_bucket(a_lo, b_lo) -> Column:
    """The first bucket two closed spans share, given their first days."""
    return F.greatest(bucket_of(a_lo), bucket_of(b_lo))


def nights(check_in, check_out) -> Column:
    """Signed length of a stay in days (``check_out - check_in``)."""
    return F.datediff(col(check_out), col(check_in))


def night_dates(check_in, check_out) -> Column:
    """Array of the nights ``d`` with ``check_in <= d < check_out``.

    ``sequence`` counts down when start is after stop, so zero-night and
    inverted stays are mapped to an empty array explicitly.
    """
    i, o = col(check_in), col(check_out)
    return F.when(o > i, F.sequence(i, F.date_sub(o, 1))).otherwise(
        F.array().cast("array<date>")
    )


def month_starts(first_day, last_day) -> Column:
    """Array of the first days of every month touched by ``[first_day, last_day]``."""
    a, b = F.trunc(col(first_day), "month"), F.trunc(col(last_day), "month")
    return F.when(b >= a, F.sequence(a, b, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )


def nights_in_range(check_in, check_out, lo, hi_excl) -> Column:
    """Number of nights of ``[check_in, check_out)`` inside ``[lo, hi_excl)``."""
    start = F.greatest(col(check_in), col(lo))
    stop = F.least(col(check_out), col(hi_excl))
    return F.greatest(F.datediff(stop, start), F.lit(0))


def part_count(rows: DataFrame) -> int:
    """Partitions that give each at most ROWS_PER_PART rows on average, and every core one."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_PART))


def one_per_code(rows: DataFrame, key: str = "code") -> DataFrame:
    """Collapse copies of a reservation (rows sharing ``code``) to one row.

    Copies are rare, so a map-side partial aggregate would only spend time
    and memory without shrinking the shuffle; rows are hash-partitioned on
    ``code`` (an evenly spread key) and de-duplicated after the exchange.
    A task holds all its codes in memory, so the number of partitions
    follows the number of rows.
    """
    if rows.isStreaming:
        return rows.repartition(key).dropDuplicates([key])
    return rows.repartition(part_count(rows), key).dropDuplicates([key])


def distinct_stays(reservations: DataFrame, *columns: str) -> DataFrame:
    """One row per reservation code, keeping ``columns``.

    Rows that share a code are copies of one booking, so any copy will do.
    Projecting first keeps the de-duplicating shuffle as narrow as the job
    allows.
    """
    cols = ["code", *[c for c in columns if c != "code"]]
    return one_per_code(reservations.select(*cols))


def dated_stays(reservations: DataFrame, *columns: str) -> DataFrame:
    """Distinct stays with both dates present."""
    cols = list(dict.fromkeys(["check_in", "check_out", *columns]))
    return distinct_stays(
        reservations.where(F.col("check_in").isNotNull() & F.col("check_out").isNotNull()),
        *cols,
    )
