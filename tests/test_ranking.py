"""Row numbers over tables larger than the sample that sets range boundaries."""

import tempfile

from pyspark.sql import functions as F
from innsight.operators.availability import ranked_rooms


def test_room_ranks_follow_room_codes(spark):
    path = tempfile.mkdtemp(prefix="innsight-rooms-") + "/rooms"
    rooms = spark.range(0, 300_000, 1, 6).select(
        F.format_string("R%07d", F.pmod(F.col("id") * 7919, F.lit(300_000))).alias("room_code"),
        F.lit("Room").alias("room_name"), F.lit(1).alias("beds"), F.lit("King").alias("bed_type"),
        F.lit(2).alias("max_occ"), F.lit(100).cast("decimal(12,2)").alias("base_price"), F.lit("plain").alias("decor"))
    rooms.write.parquet(path)
    ranked = ranked_rooms(spark.read.parquet(path))
    wrong = ranked.where(F.col("room_rank") != F.substring("room_code", 2, 7).cast("long") + 1)
    assert ranked.count() == 300_000 and wrong.count() == 0
