import pytest

from innsight.operators import revenue
from innsight.plans import revenue_jobs as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.stay_nights, revenue.STAY_NIGHTS_SQL),
    (jobs.monthly_revenue, revenue.MONTHLY_REVENUE_SQL),
    (jobs.revenue_report, revenue.REVENUE_REPORT_SQL),
    (jobs.revenue_by_room_kind, revenue.REVENUE_BY_ROOM_KIND_SQL),
    (jobs.revenue_year_over_year, revenue.REVENUE_YEAR_OVER_YEAR_SQL),
    (jobs.daily_rate_and_revpar, revenue.DAILY_RATE_AND_REVPAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, sf_small, odd_dir, job, sql):
    for d in (sf_small, odd_dir):
        assert_same(job(spark, d), d, sql)


def test_top_rooms_ranked(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        assert_same(jobs.top_rooms_by_revenue(spark, d).orderBy("rank"), d, revenue.TOP_ROOMS_BY_REVENUE_SQL, ordered=True)
