import os
import shutil
import tempfile

import pytest

from innsight.operators import intake
from innsight.plans import intake_jobs as jobs
from tests.oracle import assert_same


@pytest.fixture()
def data_copy(odd_dir):
    d = tempfile.mkdtemp(prefix="innsight-data-")
    for name in ("rooms", "reservations", "requests"):
        shutil.copyfile(os.path.join(odd_dir, f"{name}.parquet"), os.path.join(d, f"{name}.parquet"))
    return d


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.rooms_intake, intake.ROOMS_INTAKE_SQL),
        (jobs.reservations_intake, intake.RESERVATIONS_INTAKE_SQL),
        (jobs.requests_intake, intake.REQUESTS_INTAKE_SQL),
        (jobs.reservations_upsert, intake.RESERVATIONS_UPSERT_SQL),
    ],
    ids=["rooms", "reservations", "requests", "upsert"],
)
def test_intake_matches_sql_and_reruns(spark, data_copy, job, sql):
    assert_same(job(spark, data_copy), data_copy, sql)
    assert_same(job(spark, data_copy), data_copy, sql)


def test_second_merge_writes_nothing(spark, data_copy):
    jobs.reservations_upsert(spark, data_copy)
    target = jobs.store_dir(spark, data_copy) + "/keyed/reservations"
    from innsight.sources.sinks import list_committed

    assert len(list_committed(spark, target)) == 1


def test_every_delivery_is_taken_in(spark):
    target = tempfile.mkdtemp(prefix="innsight-merge-") + "/t"
    for size in (100, 200, 300):
        rows = spark.range(size).withColumnRenamed("id", "code")
        assert jobs.merge_by_key(rows, target).count() == size


def test_intake_follows_a_changed_table(spark, data_copy):
    import pyarrow.parquet as pq

    path = os.path.join(data_copy, "rooms.parquet")
    everything = pq.read_table(path)
    pq.write_table(everything.slice(0, 5), path)
    assert jobs.rooms_intake(spark, data_copy).count() == 5
    pq.write_table(everything, path)
    assert jobs.rooms_intake(spark, data_copy).count() == everything.num_rows


def test_quarantine_drops_copies_of_its_own_rows_only(spark, data_copy, monkeypatch):
    given, drop = [], jobs.one_per_code

    def noted(rows):
        given.append({r["problem"] is None for r in rows.select("problem").distinct().collect()})
        return drop(rows)

    monkeypatch.setattr(jobs, "one_per_code", noted)
    jobs.reservations_intake(spark, data_copy)
    assert given == [{True}, {False}]
