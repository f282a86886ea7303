"""Extract the reservations table from an operational SQL database.

The operational table keeps its historical column names; the extract reads
it over JDBC in parallel slices of the key range, renames and types the
columns, and writes Parquet that the cluster reads.  Slices are computed by
Spark from the key bounds (one small ``MIN``/``MAX`` query), so keys far
apart in the 64-bit range still land in some slice and no row is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight import schemas
from innsight.sources.sinks import write_snapshot

# Column names of the operational reservations table, mapped to ours.
SOURCE_COLUMNS = {
    "CODE": "code",
    "Room": "room_code",
    "CheckIn": "check_in",
    "Checkout": "check_out",
    "Rate": "rate",
    "LastName": "last_name",
    "FirstName": "first_name",
    "Adults": "adults",
    "Kids": "kids",
}


def typed_reservations(source: DataFrame, columns: dict[str, str] = SOURCE_COLUMNS) -> DataFrame:
    """Rename operational columns to ours and cast to the reservations schema."""
    types = {f.name: f.dataType for f in schemas.RESERVATIONS.fields}
    return source.select(*[F.col(src).cast(types[dst]).alias(dst) for src, dst in columns.items()])


def read_jdbc_reservations(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
    key: str = "CODE",
) -> DataFrame:
    """Read the operational table in ``num_partitions`` parallel key-range slices."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS LO, MAX({key}) AS HI FROM {table}) AS B", properties=props
    ).first()
    if bounds is None or bounds[0] is None:
        raw = spark.read.jdbc(url, table, properties=props)
    else:
        lo, hi = int(bounds[0]), int(bounds[1])
        raw = spark.read.jdbc(
            url, table, column=key, lowerBound=lo, upperBound=hi,
            numPartitions=max(1, num_partitions), properties=props,
        )
    return typed_reservations(raw)


def extract_reservations(
    spark: SparkSession,
    url: str,
    table: str,
    out_path: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Copy the operational table to Parquet at ``out_path``; returns the files read back."""
    write_snapshot(read_jdbc_reservations(spark, url, table, properties, num_partitions), out_path)
    return spark.read.schema(schemas.RESERVATIONS).parquet(out_path)
