"""Data-quality and mix reports over the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.operators import quality
from innsight.sources.tables import Tables


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays sharing a room night with other stays, with clash counts."""
    return quality.double_bookings(Tables(spark, data_dir).reservations)


def overbooked_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room nights with more guests than the room allows."""
    t = Tables(spark, data_dir)
    return quality.overbooked_nights(t.rooms, t.reservations)


def capacity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations whose party alone exceeds the room's maximum."""
    t = Tables(spark, data_dir)
    return quality.capacity_violations(t.rooms, t.reservations)


def orphan_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations naming no room, with the likely intended room."""
    t = Tables(spark, data_dir)
    return quality.orphan_reservations(t.rooms, t.reservations)


def invalid_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations with missing, inverted or zero-night dates."""
    return quality.invalid_stays(Tables(spark, data_dir).reservations)


def repeated_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes delivered more than once."""
    return quality.repeated_reservations(Tables(spark, data_dir).reservations)


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays whose rate strays far from the list price."""
    t = Tables(spark, data_dir)
    return quality.rate_outliers(t.rooms, t.reservations)


def late_entered_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays entered well after the codes booked around them."""
    return quality.late_entered_stays(Tables(spark, data_dir).reservations)


def gaps_between_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle nights between consecutive stays of each room."""
    return quality.gaps_between_stays(Tables(spark, data_dir).reservations)


def party_mix_by_bed_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays per bed type and party size."""
    t = Tables(spark, data_dir)
    return quality.party_mix_by_bed_type(t.rooms, t.reservations)


def stay_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays per decor and number of nights."""
    t = Tables(spark, data_dir)
    return quality.stay_length_distribution(t.rooms, t.reservations)


def request_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking lead times per month of arrival."""
    return quality.request_lead_times(Tables(spark, data_dir).requests)
