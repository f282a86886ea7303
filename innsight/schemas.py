"""Explicit schemas of the lodging tables.

Every reader passes one of these to Spark so that no job depends on schema
inference, and so that a source with drifting types fails loudly at the scan.
"""

from pyspark.sql import types as T

ROOMS = T.StructType(
    [
        T.StructField("room_code", T.StringType()),
        T.StructField("room_name", T.StringType()),
        T.StructField("beds", T.IntegerType()),
        T.StructField("bed_type", T.StringType()),
        T.StructField("max_occ", T.IntegerType()),
        T.StructField("base_price", T.DecimalType(12, 2)),
        T.StructField("decor", T.StringType()),
    ]
)

RESERVATIONS = T.StructType(
    [
        T.StructField("code", T.LongType()),
        T.StructField("room_code", T.StringType()),
        T.StructField("check_in", T.DateType()),
        T.StructField("check_out", T.DateType()),
        T.StructField("rate", T.DecimalType(12, 2)),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("adults", T.IntegerType()),
        T.StructField("kids", T.IntegerType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("room_pref", T.StringType()),
        T.StructField("bed_pref", T.StringType()),
        T.StructField("begin_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("adults", T.IntegerType()),
        T.StructField("kids", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

CHOICES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("option_no", T.IntegerType()),
    ]
)

CANCELLATIONS = T.StructType(
    [
        T.StructField("cancel_id", T.LongType()),
        T.StructField("code", T.LongType()),
        T.StructField("confirm", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SEARCHES = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("first_pat", T.StringType()),
        T.StructField("last_pat", T.StringType()),
        T.StructField("code_pat", T.StringType()),
        T.StructField("room_pat", T.StringType()),
        T.StructField("begin_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

TABLES = {
    "rooms": ROOMS,
    "reservations": RESERVATIONS,
    "requests": REQUESTS,
    "choices": CHOICES,
    "cancellations": CANCELLATIONS,
    "searches": SEARCHES,
}

ROOM_COLUMNS = [f.name for f in ROOMS.fields]
RESERVATION_COLUMNS = [f.name for f in RESERVATIONS.fields]
