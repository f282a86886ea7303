"""Occupancy and calendar reports over the tables in a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from innsight.operators import occupancy, room_kinds
from innsight.sources.tables import Tables

REPORT_DAY = dt.date(2024, 6, 1)
SUMMER = (dt.date(2024, 6, 1), dt.date(2024, 8, 31))
MONTH_STARTS_2024 = [dt.date(2024, m, 1) for m in range(1, 13)]


def room_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms by popularity over the 180 days before 2024-06-01."""
    t = Tables(spark, data_dir)
    return occupancy.room_overview(t.rooms, t.reservations, REPORT_DAY, 180)


def occupied_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped stay days per room code behind the popularity score."""
    return occupancy.occupied_days(Tables(spark, data_dir).reservations, REPORT_DAY, 180)


def popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity of every room on the first day of each month of 2024."""
    t = Tables(spark, data_dir)
    return occupancy.popularity_history(t.rooms, t.reservations, MONTH_STARTS_2024, 180)


def occupancy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights sold and occupied share per room and month, 2021 to 2025."""
    t = Tables(spark, data_dir)
    return occupancy.occupancy_by_month(t.rooms, t.reservations, dt.date(2021, 1, 1), dt.date(2025, 12, 1))


def free_rooms_by_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free and taken rooms for each night of summer 2024."""
    t = Tables(spark, data_dir)
    return occupancy.free_rooms_by_night(t.rooms, t.reservations, *SUMMER)


def room_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night-by-night holder calendar of every room for summer 2024."""
    t = Tables(spark, data_dir)
    return occupancy.room_calendar(t.rooms, t.reservations, *SUMMER)


def daily_arrivals_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals, departures and stays in house per calendar day."""
    return occupancy.daily_arrivals_departures(Tables(spark, data_dir).reservations)


def in_house_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays in house on 2024-06-01 with room names."""
    t = Tables(spark, data_dir)
    return occupancy.in_house_guests(t.rooms, t.reservations, REPORT_DAY)


def room_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied days and popularity score of every room as of 2024-06-01."""
    t = Tables(spark, data_dir)
    return occupancy.room_popularity(t.rooms, t.reservations, REPORT_DAY, 180)


def next_available_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest check-in among stays still open on 2024-06-01, per room."""
    t = Tables(spark, data_dir)
    return occupancy.next_available_checkin(t.rooms, t.reservations, REPORT_DAY)


def recent_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of the latest finished stay per room (maxima taken independently)."""
    t = Tables(spark, data_dir)
    return occupancy.recent_stay_length(t.rooms, t.reservations, REPORT_DAY)


def room_overview_by_decor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity, occupancy and 2024 revenue per decor and bed type."""
    t = Tables(spark, data_dir)
    return room_kinds.room_overview_by_decor(t.rooms, t.reservations)
