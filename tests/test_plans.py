"""The physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from innsight.plans import matching_jobs, occupancy_jobs, revenue_jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_overview_stays_in_the_jvm_and_prunes(spark, sf_small):
    plan = plan_of(occupancy_jobs.room_overview(spark, sf_small))
    assert "EvalPython" not in plan
    reads = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "check_in" in line]
    assert reads and all("last_name" not in line and "rate" not in line for line in reads)
    assert "GreaterThan(check_out,2023-12-04)" in plan


def test_revenue_pushes_the_year_to_the_scan(spark, sf_small):
    plan = plan_of(revenue_jobs.revenue_report(spark, sf_small))
    assert "GreaterThanOrEqual(check_in,2024-01-01)" in plan and "LessThan(check_in,2025-01-01)" in plan
    assert "EvalPython" not in plan


def test_interval_join_is_an_equi_join_on_buckets(spark, sf_small):
    plan = plan_of(matching_jobs.stay_conflicts(spark, sf_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "GreaterThanOrEqual(check_out," in plan


def test_search_joins_on_dates(spark, sf_small):
    plan = plan_of(matching_jobs.reservation_search(spark, sf_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
