"""Revenue reports over the tables in a folder (reporting year 2024)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.operators import revenue
from innsight.sources.tables import Tables

REPORT_YEAR = 2024


def stay_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per 2024 night of each stay checking in during 2024."""
    return revenue.stay_nights(Tables(spark, data_dir).reservations, REPORT_YEAR)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded 2024 revenue per room code and month, zero-filled."""
    return revenue.monthly_revenue(Tables(spark, data_dir).reservations, REPORT_YEAR)


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 revenue by room, months as whole-unit columns plus a total."""
    return revenue.revenue_report(Tables(spark, data_dir).reservations, REPORT_YEAR)


def revenue_by_room_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 revenue per month by bed type and decor."""
    t = Tables(spark, data_dir)
    return revenue.revenue_by_room_kind(t.rooms, t.reservations, REPORT_YEAR)


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, revenue of each year 2021-2025 and the change from the year before."""
    return revenue.revenue_year_over_year(Tables(spark, data_dir).reservations, 2021, 2025)


def top_rooms_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rooms with the highest 2024 revenue."""
    return revenue.top_rooms_by_revenue(Tables(spark, data_dir).reservations, REPORT_YEAR, 10)


def daily_rate_and_revpar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: average daily rate and revenue per available room-night."""
    t = Tables(spark, data_dir)
    return revenue.daily_rate_and_revpar(t.rooms, t.reservations)
