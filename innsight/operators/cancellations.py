"""Cancellation answers: look-up, outcome per answer, and the remaining table.

Answers are taken in order of ``requested_at``, then ``cancel_id``.  An
answer confirms only when ``confirm`` lower-cased is exactly ``yes``.  The
first confirming answer on an existing code cancels it; earlier answers on
that code were aborted; later ones find nothing.  All of this is decided
per code with one grouped aggregate and a join, never by walking answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.stays import one_per_code
from innsight.schemas import RESERVATION_COLUMNS


def confirms(confirm_col="confirm"):
    return F.coalesce(F.lower(F.col(confirm_col)) == "yes", F.lit(False))


def lookup_reservations(cancellations: DataFrame, reservations: DataFrame) -> DataFrame:
    """The stay each answer refers to, as the guest sees it before confirming.

    Reservations are cut to the asked-about codes (a semi-join) before the
    copies are collapsed, so the de-duplicating shuffle is small.
    """
    asked = cancellations.select("code").where(F.col("code").isNotNull()).distinct()
    stays = (
        reservations.join(asked, "code", "left_semi")
        .select("code", "room_code", "check_in", "check_out", "last_name", "first_name")
        .transform(one_per_code)
    )
    return cancellations.select("cancel_id", "code").join(stays, "code").select(
        "cancel_id", "code", "room_code", "check_in", "check_out", "last_name", "first_name"
    )


def cancellation_status(cancellations: DataFrame, reservations: DataFrame) -> DataFrame:
    """One row per answer: cancel_id, code, status (cancelled, aborted, not_found)."""
    existing = reservations.select("code").join(
        cancellations.select("code").where(F.col("code").isNotNull()).distinct(), "code", "left_semi"
    ).distinct()
    order = F.struct("requested_at", "cancel_id")
    first_yes = (
        cancellations.where(confirms() & F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.min(order).alias("first_yes"))
        .join(existing, "code", "left_semi")
    )
    answers = cancellations.withColumn("_order", order).join(
        existing.withColumn("_exists", F.lit(True)), "code", "left"
    ).join(first_yes, "code", "left")
    status = (
        F.when(F.col("code").isNull() | F.col("_exists").isNull(), "not_found")
        .when(F.col("first_yes").isNull(), "aborted")
        .when(F.col("_order") < F.col("first_yes"), "aborted")
        .when(F.col("_order") == F.col("first_yes"), "cancelled")
        .otherwise("not_found")
    )
    return answers.select("cancel_id", "code", status.alias("status"))


def cancelled_codes(status: DataFrame) -> DataFrame:
    return status.where(F.col("status") == "cancelled").select("code").distinct()


def remaining_reservations(reservations: DataFrame, status: DataFrame) -> DataFrame:
    """Reservations without the rows of cancelled codes; other rows kept as stored."""
    return reservations.select(*RESERVATION_COLUMNS).join(cancelled_codes(status), "code", "left_anti")


def cancel_reservations(reservations: DataFrame, cancellations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply answers: (reservations without cancelled codes, one status row per answer)."""
    status = cancellation_status(cancellations, reservations)
    return remaining_reservations(reservations, status), status


def cancellations_by_room(status: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per room: cancelled and aborted answers, distinct stays, and the cancelled share."""
    taken = status.where(F.col("status").isin("cancelled", "aborted"))
    codes = reservations.select("code", "room_code").join(
        taken.select("code").distinct(), "code", "left_semi"
    ).transform(one_per_code)
    per_room = taken.join(codes, "code").groupBy("room_code").agg(
        F.sum(F.when(F.col("status") == "cancelled", 1).otherwise(0)).cast("long").alias("cancelled"),
        F.sum(F.when(F.col("status") == "aborted", 1).otherwise(0)).cast("long").alias("aborted"),
    )
    wanted = per_room.select(F.col("room_code").alias("_room"))
    stays = (
        reservations.select("room_code", "code")
        .join(wanted, F.col("room_code").eqNullSafe(F.col("_room")), "left_semi")
        .groupBy(F.col("room_code").alias("_room"))
        .agg(F.countDistinct("code").alias("stays"))
    )
    return per_room.join(stays, F.col("room_code").eqNullSafe(F.col("_room"))).select(
        "room_code", "cancelled", "aborted", "stays", (F.col("cancelled") / F.col("stays")).alias("cancel_share")
    )


# The same results stated in DuckDB SQL.

LOOKUP_RESERVATIONS_SQL = """
SELECT c.cancel_id, v.code, v.room_code, v.check_in, v.check_out, v.last_name, v.first_name
FROM cancellations c
JOIN (SELECT DISTINCT code, room_code, check_in, check_out, last_name, first_name FROM reservations) v
  ON v.code = c.code
"""

CANCELLATION_STATUS_SQL = """
WITH ordered AS (
  SELECT c.*, row_number() OVER (ORDER BY requested_at, cancel_id) AS pos,
         coalesce(lower(confirm) = 'yes', false) AS yes,
         c.code IN (SELECT code FROM reservations) AS known
  FROM cancellations c
),
first_yes AS (
  SELECT code, min(pos) AS p FROM ordered WHERE yes AND known GROUP BY code
)
SELECT o.cancel_id, o.code,
       CASE WHEN o.code IS NULL OR NOT coalesce(o.known, false) THEN 'not_found'
            WHEN f.p IS NULL OR o.pos < f.p THEN 'aborted'
            WHEN o.pos = f.p THEN 'cancelled'
            ELSE 'not_found' END AS status
FROM ordered o LEFT JOIN first_yes f ON f.code = o.code
"""

CANCELLATIONS_BY_ROOM_SQL = f"""
WITH status AS ({CANCELLATION_STATUS_SQL}),
rooms_of AS (SELECT DISTINCT code, room_code FROM reservations),
per_room AS (
  SELECT r.room_code,
         CAST(sum(CASE WHEN s.status = 'cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled,
         CAST(sum(CASE WHEN s.status = 'aborted' THEN 1 ELSE 0 END) AS BIGINT) AS aborted
  FROM status s JOIN rooms_of r ON r.code = s.code
  WHERE s.status IN ('cancelled', 'aborted') GROUP BY r.room_code
),
stays AS (SELECT room_code, count(DISTINCT code) AS stays FROM reservations GROUP BY room_code)
SELECT p.room_code, p.cancelled, p.aborted, CAST(st.stays AS BIGINT) AS stays,
       p.cancelled / CAST(st.stays AS DOUBLE) AS cancel_share
FROM per_room p JOIN stays st ON st.room_code IS NOT DISTINCT FROM p.room_code
"""
