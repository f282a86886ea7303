import pytest

from innsight.operators import quality
from innsight.plans import quality_jobs as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.double_bookings, quality.DOUBLE_BOOKINGS_SQL),
    (jobs.overbooked_nights, quality.OVERBOOKED_NIGHTS_SQL),
    (jobs.capacity_violations, quality.CAPACITY_VIOLATIONS_SQL),
    (jobs.orphan_reservations, quality.ORPHAN_RESERVATIONS_SQL),
    (jobs.invalid_stays, quality.INVALID_STAYS_SQL),
    (jobs.repeated_reservations, quality.REPEATED_RESERVATIONS_SQL),
    (jobs.rate_outliers, quality.RATE_OUTLIERS_SQL),
    (jobs.late_entered_stays, quality.LATE_ENTERED_STAYS_SQL),
    (jobs.gaps_between_stays, quality.GAPS_BETWEEN_STAYS_SQL),
    (jobs.party_mix_by_bed_type, quality.PARTY_MIX_BY_BED_TYPE_SQL),
    (jobs.stay_length_distribution, quality.STAY_LENGTH_DISTRIBUTION_SQL),
    (jobs.request_lead_times, quality.REQUEST_LEAD_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, sf_small, odd_dir, job, sql):
    for d in (sf_small, odd_dir):
        assert_same(job(spark, d), d, sql)


def test_invalid_stays_drops_copies_among_problems_only(spark):
    rows = [(1, "2024-06-01", "2024-06-03"), (2, "2024-06-03", "2024-06-01"), (2, "2024-06-03", "2024-06-01"), (3, None, "2024-06-01")]
    stays = spark.createDataFrame(rows, "code long, i string, o string").selectExpr("code", "date(i) check_in", "date(o) check_out")
    found = quality.invalid_stays(stays)
    assert sorted((r["code"], r["problem"]) for r in found.collect()) == [(2, "inverted"), (3, "missing_date")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Repartition") < plan.index("Filter")


def test_double_bookings_shuffle_the_stays_once(spark):
    # long stays and copies across the ends of months, in two rooms
    stays = spark.sql("""
        select code, if(code % 3 = 0, 'R1', 'R2') room_code, date_add(date'2024-01-20', int(code * 37 % 90)) check_in,
               date_add(date'2024-01-21', int(code * 37 % 90 + code * 11 % 50)) check_out
        from (select id as code from range(40) union all select id from range(5))""")
    rows = {r["code"]: r for r in stays.collect()}.values()
    want = {}
    for a in rows:
        others = [b["code"] for b in rows if b["room_code"] == a["room_code"] and b["code"] != a["code"]
                  and a["check_in"] < b["check_out"] and b["check_in"] < a["check_out"]]
        if others:
            want[a["code"]] = (len(others), min(others))
    saved = []
    checkpoint = type(stays).checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(stays), "checkpoint", lambda df, eager=True: saved.append(df) or checkpoint(df, eager))
        found = quality.double_bookings(stays).collect()
    assert {r["code"]: (r["clashes"], r["first_clash"]) for r in found} == want
    assert "Join" not in saved[0]._jdf.queryExecution().optimizedPlan().toString()
