"""Dropping copies of reservations holds few of them in one task, however many there are."""

from pyspark.sql import functions as F

from innsight.functions import stays
from innsight.operators import intake


def _most_in_a_partition(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_partitions_follow_the_number_of_reservations(spark, monkeypatch):
    monkeypatch.setattr(stays, "ROWS_PER_PART", 100)
    rows = spark.range(10_000).selectExpr("id % 9000 code")
    once = stays.one_per_code(rows)
    assert once.count() == 9000 and _most_in_a_partition(once) < 200


def test_new_keys_are_found_in_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(stays, "ROWS_PER_PART", 100)
    rows = spark.range(10_000).selectExpr("id % 9000 code")
    new = intake.new_keys(rows, spark.range(1000).toDF("code"), "code")
    assert new.count() == 8000 and _most_in_a_partition(new) < 200
