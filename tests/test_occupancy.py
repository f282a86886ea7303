import pytest

from innsight.operators import occupancy
from innsight.plans import occupancy_jobs as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.occupied_days, occupancy.OCCUPIED_DAYS_SQL),
    (jobs.popularity_history, occupancy.POPULARITY_HISTORY_SQL),
    (jobs.occupancy_by_month, occupancy.OCCUPANCY_BY_MONTH_SQL),
    (jobs.free_rooms_by_night, occupancy.FREE_ROOMS_BY_NIGHT_SQL),
    (jobs.room_calendar, occupancy.ROOM_CALENDAR_SQL),
    (jobs.daily_arrivals_departures, occupancy.DAILY_ARRIVALS_DEPARTURES_SQL),
    (jobs.in_house_guests, occupancy.IN_HOUSE_GUESTS_SQL),
    (jobs.room_popularity, occupancy.ROOM_POPULARITY_SQL),
    (jobs.next_available_checkin, occupancy.NEXT_AVAILABLE_CHECKIN_SQL),
    (jobs.recent_stay_length, occupancy.RECENT_STAY_LENGTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, sf_small, odd_dir, job, sql):
    for d in (sf_small, odd_dir):
        assert_same(job(spark, d), d, sql)


def test_room_overview_order(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        assert_same(jobs.room_overview(spark, d), d, occupancy.ROOM_OVERVIEW_SQL, ordered=True)
