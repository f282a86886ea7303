"""Reports over offers and finds, of which there are many per request, neither sort nor shuffle them."""

from pyspark.sql import functions as F

from innsight.operators import availability, bookings
from tests.fixture import frames


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_booking_funnel_does_not_sort_offers(spark):
    t = frames(spark)
    offers = spark.createDataFrame([(1, 1, "exact"), (1, 2, "exact"), (2, 1, "alternative")], "request_id long, option_no int, match_kind string")
    funnel = bookings.booking_funnel(t["requests"], offers, t["choices"], t["requests"].where("request_id = 1"))
    got = {r["request_id"]: (r["offer_kind"], r["offers"], r["outcome"]) for r in funnel.collect()}
    assert got[1] == ("exact", 2, "booked") and got[2] == ("alternative", 1, "declined") and got[4] == ("none", 0, "no_choice")
    assert "SortAggregate" not in _plan(funnel)


def test_booking_reads_offers_once(spark):
    t = frames(spark)
    read = spark.sparkContext.accumulator(0)

    def count(option):
        read.add(1)
        return option

    counted = F.udf(count, "int").asNondeterministic()

    offers = t["rooms"].where("room_code = 'A01'").select(F.lit(1).cast("long").alias("request_id"), F.lit(1).alias("n"), "*")
    offers = offers.withColumn("option_no", counted("n"))
    booked = bookings.book_reservations(t["reservations"], F.broadcast(t["requests"]), offers, F.broadcast(t["choices"]))
    assert [r["code"] for r in booked.collect()] == [112]
    assert read.value == 1


def test_occupied_alternatives_counts_stays_once_for_equal_dates(spark):
    t = frames(spark)
    stay = t["reservations"].where("check_in < check_out").select("room_code", "check_in", "check_out").first()
    # a thousand made-up requests that are offered the same taken room for the same dates
    asked = spark.range(1000).select(F.col("id").alias("request_id"), F.lit(stay["check_in"]).alias("begin_date"), F.lit(stay["check_out"]).alias("end_date"))
    offers = asked.select("request_id", F.lit(1).alias("option_no"), F.lit("alternative").alias("match_kind"), F.lit(stay["room_code"]).alias("room_code"))
    found = availability.occupied_alternatives(offers, asked, t["reservations"])
    assert found.count() == found.where("blocking_stays >= 1").count() == 1000
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan[plan.index("Aggregate"):]


def test_conflicts_drop_copies_before_stays_meet_requests(spark):
    requests = spark.sql("select id request_id, date'2024-06-03' begin_date, date'2024-06-05' end_date from range(3)")
    stays = spark.sql("select 7L code, 'R1' room_code, date'2024-06-04' check_in, date'2024-06-06' check_out from range(2)")
    found = availability.stay_conflicts(requests, stays)
    assert sorted(map(tuple, found.collect())) == [(i, "R1", 7) for i in range(3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Join") < plan.index("Aggregate")
