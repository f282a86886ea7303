"""Booking, cancellation and nightly close: outputs, reruns and round trips."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from innsight.operators import availability, cancellations
from innsight.plans import batch_jobs
from innsight.schemas import RESERVATION_COLUMNS, TABLES
from innsight.sources import sinks
from tests.oracle import assert_same


@pytest.fixture()
def data_copy(sf_small):
    """A private copy of the small tables, so each test has its own store."""
    d = tempfile.mkdtemp(prefix="innsight-data-")
    for name in TABLES:
        shutil.copyfile(os.path.join(sf_small, f"{name}.parquet"), os.path.join(d, f"{name}.parquet"))
    return d


def test_booking_batch_appends_once(spark, data_copy):
    first = batch_jobs.booking_batch(spark, data_copy)
    assert_same(first, data_copy, availability.BOOKINGS_SQL + "\nSELECT * FROM bookings")
    before = batch_jobs.reservations_table(spark, data_copy).count()
    again = batch_jobs.booking_batch(spark, data_copy)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    assert batch_jobs.reservations_table(spark, data_copy).count() == before
    base = batch_jobs.Tables(spark, data_copy).reservations
    assert before == base.count() + first.count()
    top = base.agg(F.max("code")).first()[0]
    codes = [r["code"] for r in first.collect()]
    assert len(set(codes)) == len(codes) and all(c > top for c in codes)


def test_cancellation_batch(spark, data_copy):
    status = batch_jobs.cancellation_batch(spark, data_copy)
    assert_same(status, data_copy, cancellations.CANCELLATION_STATUS_SQL)
    name = batch_jobs.delivery(spark, data_copy, "reservations", "cancellations")
    snap = spark.read.parquet(batch_jobs.store_dir(spark, data_copy) + f"/snapshots/after_{name}")
    base = batch_jobs.Tables(spark, data_copy).reservations
    gone = status.where("status = 'cancelled'").select("code")
    assert snap.count() == base.join(gone, "code", "left_anti").count()
    assert snap.join(gone, "code").count() == 0


def test_nightly_close_is_restartable(spark, data_copy):
    snap = batch_jobs.nightly_close(spark, data_copy)
    rows = sorted(map(tuple, snap.select(*RESERVATION_COLUMNS).collect()), key=repr)
    again = sorted(map(tuple, batch_jobs.nightly_close(spark, data_copy).collect()), key=repr)
    assert rows == again
    base = batch_jobs.Tables(spark, data_copy)
    status = cancellations.cancellation_status(base.cancellations, base.reservations)
    kept = cancellations.remaining_reservations(base.reservations, status).count()
    top = base.reservations.agg(F.max("code")).first()[0]
    new = snap.where(F.col("code") > top)
    assert snap.count() == kept + new.count()
    assert new.select("code").distinct().count() == new.count()


def test_nightly_close_matches_duckdb_sql(spark, data_copy):
    assert_same(batch_jobs.nightly_close(spark, data_copy), data_copy, batch_jobs.NIGHTLY_CLOSE_SQL)


def _deliver(spark, source, target, name, share):
    """Replace a table of ``target`` by the rows of ``source`` whose first column falls in ``share`` of 10."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    keep = [i for i, k in enumerate(table.column(0).to_pylist()) if hash(k) % 10 < share]
    pq.write_table(table.take(pa.array(keep, pa.int64())), os.path.join(target, f"{name}.parquet"))


def test_growing_deliveries_book_each_request_once(spark, sf_small, data_copy, monkeypatch):
    booked = []
    for share in (3, 6, 10):
        _deliver(spark, sf_small, data_copy, "choices", share)
        booked += [r["request_id"] for r in batch_jobs.booking_batch(spark, data_copy).collect()]
        before = batch_jobs.reservations_table(spark, data_copy).count()
        monkeypatch.chdir(tempfile.mkdtemp(prefix="innsight-cwd-"))
        batch_jobs.booking_batch(spark, data_copy)
        assert batch_jobs.reservations_table(spark, data_copy).count() == before
    assert booked and len(set(booked)) == len(booked)
    base = batch_jobs.Tables(spark, data_copy).reservations.count()
    assert before == base + len(booked)


def test_nothing_is_written_without_bookings(spark, sf_small, data_copy):
    _deliver(spark, sf_small, data_copy, "choices", 0)
    assert batch_jobs.booking_batch(spark, data_copy).count() == 0
    assert not batch_jobs.committed(spark, batch_jobs.store_dir(spark, data_copy) + "/reservations_appends")
    assert batch_jobs.reservations_table(spark, data_copy).count() == batch_jobs.Tables(spark, data_copy).reservations.count()


def test_a_stopped_batch_loses_no_booking(spark, sf_small, data_copy, monkeypatch):
    """The first run dies right after its first write; a changed table of choices follows."""
    publish = sinks._publish

    def publish_and_stop(df, path):
        publish(df, path)
        raise RuntimeError("stopped")

    _deliver(spark, sf_small, data_copy, "choices", 5)
    monkeypatch.setattr(sinks, "_publish", publish_and_stop)
    with pytest.raises(RuntimeError):
        batch_jobs.booking_batch(spark, data_copy)
    monkeypatch.setattr(sinks, "_publish", publish)
    _deliver(spark, sf_small, data_copy, "choices", 10)
    batch_jobs.booking_batch(spark, data_copy)
    confirmed = spark.read.parquet(batch_jobs.appends_dir(spark, data_copy))
    requests = [r.request_id for r in confirmed.collect()]
    assert requests and len(set(requests)) == len(requests)
    table = batch_jobs.reservations_table(spark, data_copy)
    found = table.join(confirmed.select("code"), "code").groupBy("code").count().collect()
    assert len(found) == len(requests) and {r["count"] for r in found} == {1}
