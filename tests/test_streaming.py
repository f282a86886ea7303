"""Streaming jobs give the batch answers whatever the batch split, and survive restarts.

The reservations of the odd tables are cut into three files by code range,
with some rows copied into a later file, so repeats arrive in different
batches; the first file is processed alone, then the run restarts.
"""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from innsight.operators import availability, intake, occupancy, revenue
from innsight.sources.tables import load_table
from innsight.streaming import jobs
from tests.oracle import assert_same


def split_table(spark, src_dir, name, dst_dir, key, parts=3, repeat_every=97):
    df = load_table(spark, src_dir, name)
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    pieces = []
    lo = None
    for hi in bounds + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(key) > lo)
        if hi is not None:
            cond = cond & (F.col(key) <= hi)
        pieces.append(df.where(cond))
        lo = hi
    repeats = df.where(F.col(key) % repeat_every == 0)
    pieces[-1] = pieces[-1].unionByName(repeats)
    for i, p in enumerate(pieces):
        tmp = tempfile.mkdtemp(prefix="piece-")
        p.coalesce(1).write.mode("overwrite").parquet(tmp + "/p")
        f = [x for x in os.listdir(tmp + "/p") if x.endswith(".parquet")][0]
        yield i, os.path.join(tmp, "p", f)


@pytest.fixture()
def stream_dir(spark, odd_dir):
    d = tempfile.mkdtemp(prefix="innsight-stream-")
    for t in ("rooms", "reservations", "requests", "cancellations", "searches", "choices"):
        shutil.copy(os.path.join(odd_dir, f"{t}.parquet"), os.path.join(d, f"{t}.parquet"))
    return d


def staged(spark, stream_dir, name, key):
    """A source folder where ``name`` arrives as three files, the first one alone."""
    src = tempfile.mkdtemp(prefix="innsight-src-")
    files = list(split_table(spark, stream_dir, name, src, key))
    shutil.copy(files[0][1], os.path.join(src, f"{name}-0.parquet"))
    rest = [(i, f) for i, f in files[1:]]

    def release():
        for i, f in rest:
            shutil.copy(f, os.path.join(src, f"{name}-{i}.parquet"))

    return src, release


def test_reservations_intake_stream(spark, stream_dir):
    src, release = staged(spark, stream_dir, "reservations", "code")
    out = tempfile.mkdtemp(prefix="innsight-out-")
    rooms = load_table(spark, stream_dir, "rooms")
    jobs.run_reservations_intake(spark, src, rooms, out, max_files=1)
    release()
    got = jobs.run_reservations_intake(spark, src, rooms, out, max_files=1)
    assert_same(got, stream_dir, intake.RESERVATIONS_INTAKE_SQL)


def test_room_overview_stream(spark, stream_dir):
    src, release = staged(spark, stream_dir, "reservations", "code")
    out = tempfile.mkdtemp(prefix="innsight-out-")
    rooms = load_table(spark, stream_dir, "rooms")
    jobs.run_room_overview(spark, src, rooms, out, max_files=1)
    release()
    got = jobs.run_room_overview(spark, src, rooms, out, max_files=1)
    assert_same(got, stream_dir, occupancy.ROOM_OVERVIEW_SQL, ordered=True)


def test_monthly_revenue_stream(spark, stream_dir):
    src, release = staged(spark, stream_dir, "reservations", "code")
    out = tempfile.mkdtemp(prefix="innsight-out-")
    jobs.run_monthly_revenue(spark, src, out, max_files=1)
    release()
    assert_same(jobs.run_monthly_revenue(spark, src, out, max_files=1), stream_dir, revenue.MONTHLY_REVENUE_SQL)


def test_cancellations_stream(spark, stream_dir):
    src, release = staged(spark, stream_dir, "cancellations", "cancel_id")
    out = tempfile.mkdtemp(prefix="innsight-out-")
    res = load_table(spark, stream_dir, "reservations")
    jobs.run_cancellations_apply(spark, src, res, out, max_files=1)
    release()
    got = jobs.run_cancellations_apply(spark, src, res, out, max_files=1)
    assert_same(got, stream_dir, jobs.CANCELLATIONS_APPLY_SQL)


def test_request_streams(spark, stream_dir):
    src, release = staged(spark, stream_dir, "requests", "request_id")
    rooms = load_table(spark, stream_dir, "rooms")
    res = load_table(spark, stream_dir, "reservations")
    out_a, out_b = tempfile.mkdtemp(prefix="innsight-out-"), tempfile.mkdtemp(prefix="innsight-out-")
    jobs.run_room_offers(spark, src, rooms, res, out_a, max_files=1)
    jobs.run_request_counts_hourly(spark, src, out_b, max_files=1)
    release()
    assert_same(jobs.run_room_offers(spark, src, rooms, res, out_a, max_files=1), stream_dir, availability.ROOM_OFFERS_SQL)
    got = jobs.run_request_counts_hourly(spark, src, out_b, max_files=1)
    assert_same(got, stream_dir, jobs.REQUEST_COUNTS_HOURLY_SQL)
