"""Turning chosen offers into reservations, and what a booking batch implies.

Bookings in one batch are priced and numbered together and do not see each
other, so two guests can take the same room for the same dates; the
:func:`batch_double_bookings` report finds those clashes.  The stored
``rate`` of a new booking is the whole stay's price (the revenue report
still multiplies ``rate`` by the nights).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.pricing import stay_price
from innsight.functions.ranking import dense_row_numbers
from innsight.functions.stays import bucket_of, blocks, first_shared_bucket, span_high, span_low
from innsight.session import ensure_checkpoint_dir

CONFIRMATION_COLUMNS = [
    "request_id", "code", "room_code", "check_in", "check_out", "rate", "last_name", "first_name",
    "adults", "kids", "room_name", "bed_type",
]


def chosen_offers(offers: DataFrame, choices: DataFrame) -> DataFrame:
    """Offers whose number a guest picked; null, zero, negative or unknown numbers pick nothing."""
    picks = choices.where(F.col("option_no").isNotNull()).select("request_id", "option_no")
    return offers.join(picks, ["request_id", "option_no"])


def book_reservations(reservations: DataFrame, requests: DataFrame, offers: DataFrame, choices: DataFrame) -> DataFrame:
    """New reservation rows for every chosen offer, with fresh codes and prices.

    ``code`` continues after the largest existing code, numbering bookings
    by request id with a distributed row numbering (no single-task window).
    Columns: request_id, code, room_code, check_in, check_out, rate,
    last_name, first_name, adults, kids, room_name, bed_type.
    """
    req = requests.select(
        "request_id", "first_name", "last_name",
        F.col("begin_date").alias("check_in"), F.col("end_date").alias("check_out"), "adults", "kids",
    )
    booked = chosen_offers(offers, choices).select(
        "request_id", "room_code", "room_name", "bed_type", "base_price"
    ).join(req, "request_id")
    priced = booked.withColumn("rate", stay_price("base_price", "check_in", "check_out").cast("decimal(12,2)"))
    top = reservations.select(F.max("code")).scalar()
    # numbering reads its input twice, and offers are many more than bookings
    ensure_checkpoint_dir(requests.sparkSession)
    numbered = dense_row_numbers(priced.checkpoint(eager=True), ["request_id"], name="_n")
    return numbered.select(
        "request_id",
        (F.coalesce(top, F.lit(0)) + F.col("_n")).cast("long").alias("code"),
        "room_code", "check_in", "check_out", "rate", "last_name", "first_name", "adults", "kids",
        "room_name", "bed_type",
    )


def batch_double_bookings(bookings: DataFrame) -> DataFrame:
    """Pairs of requests of one batch booked into the same room for clashing dates.

    Each booking is spread over the week buckets of its closed span and
    self-joined on (room, bucket); a clashing pair is kept only in the
    first bucket both spans share, so candidate pairs are limited to
    bookings near in time instead of every pair in a room.
    """
    b = bookings.where(F.col("check_in").isNotNull() & F.col("check_out").isNotNull()).select(
        "request_id", "room_code", "check_in", "check_out",
        span_low("check_in", "check_out").alias("lo"),
        F.explode(F.sequence(bucket_of(span_low("check_in", "check_out")), bucket_of(span_high("check_in", "check_out")))).alias("bucket"),
    )
    a = b.select(*[F.col(c).alias(f"a_{c}") for c in b.columns])
    c = b.select(*[F.col(x).alias(f"b_{x}") for x in b.columns])
    pairs = a.join(
        c,
        (F.col("a_room_code") == F.col("b_room_code"))
        & (F.col("a_bucket") == F.col("b_bucket"))
        & (F.col("a_request_id") < F.col("b_request_id")),
    )
    clash = blocks("a_check_in", "a_check_out", "b_check_in", "b_check_out") | blocks(
        "b_check_in", "b_check_out", "a_check_in", "a_check_out"
    )
    first = F.col("a_bucket") == first_shared_bucket("a_lo", "b_lo")
    return pairs.where(clash & first).select(
        F.col("a_request_id").alias("request_a"), F.col("b_request_id").alias("request_b"),
        F.col("a_room_code").alias("room_code"),
    ).distinct()


def booking_funnel(requests: DataFrame, offers: DataFrame, choices: DataFrame, bookings: DataFrame) -> DataFrame:
    """How far each request got: offer kind, number of offers, and outcome."""
    per_req = offers.groupBy("request_id").agg(
        F.max(F.col("match_kind") == "exact").alias("exact"), F.count(F.lit(1)).cast("int").alias("n")
    ).withColumn("kind", F.when(F.col("exact"), "exact").otherwise("alternative"))
    booked = bookings.select("request_id").distinct().withColumn("_booked", F.lit(True))
    picks = choices.select("request_id", "option_no").withColumn("_chose", F.lit(True))
    joined = (
        requests.select("request_id")
        .join(per_req, "request_id", "left")
        .join(booked, "request_id", "left")
        .join(picks, "request_id", "left")
    )
    outcome = (
        F.when(F.col("_booked"), "booked")
        .when(F.col("_chose").isNull(), "no_choice")
        .when(F.col("option_no").isNull(), "declined")
        .otherwise("invalid_choice")
    )
    return joined.select(
        "request_id",
        F.coalesce("kind", F.lit("none")).alias("offer_kind"),
        F.coalesce("n", F.lit(0)).cast("int").alias("offers"),
        outcome.alias("outcome"),
    )
