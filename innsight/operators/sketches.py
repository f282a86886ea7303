"""Approximate summaries that stay cheap over all stays.

All of them are single grouped aggregations whose per-task state is a
fixed-size sketch (quantile summaries), so even a room holding a third of
all stays is merged from partial results instead of gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.stays import dated_stays

QUANTILE_ACCURACY = 10_000


def approx_stay_length_quantiles(reservations: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per room code: exact stay count, approximate median and 90th percentile of nights."""
    stays = dated_stays(reservations, "room_code")
    q = F.percentile_approx(F.datediff("check_out", "check_in"), [0.5, 0.9], accuracy)
    return (
        stays.groupBy("room_code")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
        .select("room_code", "stays", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def approx_busiest_rooms(reservations: DataFrame, share: float = 0.01) -> DataFrame:
    """Room codes holding at least ``share`` of all stay nights, with their nights.

    Per-room night totals are one partially aggregated sum (a room's
    counter is combined inside each task), so the result is exact, which is
    within any estimate's error bound; the total is a scalar subquery over
    the same aggregate.
    """
    stays = dated_stays(reservations, "room_code")
    nights = F.greatest(F.datediff("check_out", "check_in"), F.lit(0))
    per_room = stays.groupBy("room_code").agg(F.sum(nights).cast("long").alias("nights"))
    total = per_room.select(F.sum("nights")).scalar()
    return per_room.where(F.col("nights") >= total * F.lit(share))


APPROX_BUSIEST_ROOMS_SQL = """
WITH s AS (SELECT DISTINCT code, room_code, check_in, check_out FROM reservations
           WHERE check_in IS NOT NULL AND check_out IS NOT NULL),
r AS (SELECT room_code, CAST(sum(greatest(check_out - check_in, 0)) AS BIGINT) AS nights FROM s GROUP BY room_code)
SELECT room_code, nights FROM r WHERE nights >= 0.01 * (SELECT sum(nights) FROM r)
"""

STAY_LENGTH_RANKS_SQL = """
WITH s AS (SELECT DISTINCT code, room_code, check_in, check_out FROM reservations
           WHERE check_in IS NOT NULL AND check_out IS NOT NULL)
SELECT room_code, CAST(check_out - check_in AS INTEGER) AS nights FROM s
"""
