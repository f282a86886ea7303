"""Writers never overwrite, skip what is committed, and hide unfinished folders."""

import os
import shutil
import tempfile

import pytest

from innsight import schemas
from innsight.sources.sinks import append_batch, list_committed, read_batches, write_reservations, write_snapshot
from innsight.sources.tables import load_table


def test_snapshot_refuses_its_own_input(spark, sf_small):
    copy = tempfile.mkdtemp(prefix="innsight-sink-")
    shutil.copy(os.path.join(sf_small, "reservations.parquet"), copy)
    res = load_table(spark, copy, "reservations")
    for target in (os.path.join(copy, "reservations.parquet"), copy, "file://" + copy):
        with pytest.raises(ValueError):
            write_snapshot(res, target)
    assert sorted(os.listdir(copy)) == ["reservations.parquet"]


def test_snapshot_never_hides_other_rows(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="innsight-sink-"), "snap")
    write_snapshot(spark.range(5), out)
    write_snapshot(spark.range(5), out)
    with pytest.raises(FileExistsError):
        write_snapshot(spark.range(100), out)
    assert spark.read.parquet(out).count() == 5
    assert [p for p in os.listdir(os.path.dirname(out)) if ".staging-" in p] == []


def test_batches_append_once_and_skip_empty(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="innsight-sink-"), "t")
    rows = spark.createDataFrame([(1, "A01")], "code long, room_code string")
    append_batch(rows, table, "b1")
    append_batch(rows, table, "b1")
    assert append_batch(rows.limit(0), table, "b2") is None
    os.makedirs(os.path.join(table, "batch_id=b3.staging-unfinished"))
    assert [d.rsplit("=", 1)[1] for d in list_committed(spark, table)] == ["b1"]
    assert read_batches(spark, table, rows.schema).count() == 1


def test_write_reservations_modes(spark, odd_dir):
    res = load_table(spark, odd_dir, "reservations").limit(10)
    base = tempfile.mkdtemp(prefix="innsight-sink-")
    write_reservations(res, os.path.join(base, "table"), "append", batch_id="one")
    write_reservations(res, os.path.join(base, "snapshot"), "snapshot")
    assert read_batches(spark, os.path.join(base, "table"), schemas.RESERVATIONS).count() == 10
    assert spark.read.parquet(os.path.join(base, "snapshot")).count() == 10
    with pytest.raises(ValueError):
        write_reservations(res, os.path.join(base, "x"), "append")
