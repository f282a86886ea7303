"""Batch jobs that change the reservations table: bookings, cancellations, nightly close.

Every output goes under the shared folder named by ``spark.checkpoint.dir``
(see :func:`innsight.session.work_dir`), in a store derived from the input
folder, and every step is skip-if-committed: a rerun after a stop reads
what the first run finished and redoes only the rest, so no booking is
added twice and a restarted close yields the same snapshot.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from innsight import schemas
from innsight.operators import availability, bookings, cancellations, occupancy, pricing, repair, revenue, sharing
from innsight.schemas import RESERVATION_COLUMNS
from innsight.session import work_dir
from innsight.sources.sinks import append_batch, committed, delivery_id, qualified, read_batches, write_once
from innsight.sources.tables import Tables, table_path

REPORT_DAY = "2024-06-01"
REPORT_YEAR = 2024
DORMITORIES = ("HALL01",)


def store_dir(spark: SparkSession, data_dir: str) -> str:
    """The shared folder holding outputs derived from the tables in ``data_dir``."""
    digest = hashlib.sha1(qualified(spark, data_dir).encode()).hexdigest()[:12]
    return work_dir(spark, "store", digest)


def appends_dir(spark: SparkSession, data_dir: str) -> str:
    """The booking batches appended to the reservations table, one folder each.

    A batch holds its reservations' columns and those of their confirmations,
    so a booking is confirmed and in the table from the same moment on.
    """
    return f"{store_dir(spark, data_dir)}/reservations_appends"


def reservations_table(spark: SparkSession, data_dir: str, exclude_batch: str | None = None) -> DataFrame:
    """The reservations table: the delivered rows plus every committed booking batch."""
    base = Tables(spark, data_dir).reservations
    appended = read_batches(
        spark, appends_dir(spark, data_dir), schemas.RESERVATIONS, exclude=exclude_batch
    )
    return base.unionByName(appended)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def delivery(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Name of the present delivery of some tables of a folder."""
    return delivery_id(spark, *[table_path(data_dir, name) for name in tables])


def run_booking_batch(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Book every chosen offer and append the new rows to the reservations table.

    Offers are computed against the table as it stood before this batch, and
    a request booked by an earlier batch isn't booked again.  The batch is
    named after the delivery unless ``batch_id`` is given.  A single write adds
    the bookings to the table and confirms them, so a stop at any moment leaves
    either all of a batch or nothing; without bookings nothing is written.
    Returns the confirmation rows of this batch.
    """
    batch_id = batch_id or delivery(spark, data_dir, "rooms", "reservations", "requests", "choices")
    folder = appends_dir(spark, data_dir)
    path = f"{folder}/batch_id={batch_id}"
    if not committed(spark, path):
        t = Tables(spark, data_dir)
        before = reservations_table(spark, data_dir, exclude_batch=batch_id)
        offers = availability.room_offers(t.requests, t.rooms, before, choices=t.choices)
        new_rows = bookings.book_reservations(before, t.requests, offers, t.choices)
        booked = read_batches(spark, folder, new_rows.schema).select("request_id")
        if not booked.isEmpty():
            open_choices = t.choices.join(booked, "request_id", "left_anti")
            new_rows = bookings.book_reservations(before, t.requests, offers, open_choices)
        if append_batch(new_rows, folder, batch_id) is None:
            return new_rows.limit(0).select(*bookings.CONFIRMATION_COLUMNS)
    return _read(spark, path).select(*bookings.CONFIRMATION_COLUMNS)


def booking_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book the chosen offers of the folder's requests and append them."""
    return run_booking_batch(spark, data_dir)


def run_cancellation_batch(
    spark: SparkSession, data_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Apply cancellation answers: write their outcomes and the remaining reservations.

    Outputs are named after the delivery unless ``batch_id`` is given.

    The remaining table is a new snapshot folder; the delivered table is
    never overwritten.  Returns one status row per answer.
    """
    store = store_dir(spark, data_dir)
    batch_id = batch_id or delivery(spark, data_dir, "reservations", "cancellations")
    status_path = f"{store}/cancellation_status/batch_id={batch_id}"
    t = Tables(spark, data_dir)
    table = t.reservations
    if not committed(spark, status_path):
        write_once(cancellations.cancellation_status(t.cancellations, table), status_path)
    status = _read(spark, status_path)
    write_once(
        cancellations.remaining_reservations(table, status),
        f"{store}/snapshots/after_{batch_id}",
    )
    return status.select("cancel_id", "code", "status")


def cancellation_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the folder's cancellation answers."""
    return run_cancellation_batch(spark, data_dir)


def run_nightly_close(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Cancellations, then bookings, then a new snapshot with its reports.

    A night is named after the delivery of its tables unless ``run_id`` is
    given, so a restart goes on where it stopped and new tables close anew.

    Writes, in order and each once: cancellation statuses, booking
    confirmations, the new reservations snapshot, and the room overview and
    revenue report built on that snapshot.  New codes continue after every
    code seen before the run, cancelled ones included.  Returns the snapshot.
    """
    run_id = run_id or delivery(spark, data_dir, "rooms", "reservations", "requests", "choices", "cancellations")
    base = f"{store_dir(spark, data_dir)}/close/{run_id}"
    t = Tables(spark, data_dir)
    original = t.reservations

    status_path = f"{base}/cancellation_status"
    if not committed(spark, status_path):
        write_once(cancellations.cancellation_status(t.cancellations, original), status_path)
    remaining = cancellations.remaining_reservations(original, _read(spark, status_path))

    confirm_path = f"{base}/booking_confirmations"
    if not committed(spark, confirm_path):
        offers = availability.room_offers(t.requests, t.rooms, remaining, choices=t.choices)
        new_rows = bookings.book_reservations(original, t.requests, offers, t.choices)
        write_once(new_rows, confirm_path)
    added = _read(spark, confirm_path).select(*RESERVATION_COLUMNS)

    snapshot_path = f"{base}/reservations"
    write_once(remaining.unionByName(added), snapshot_path)
    snapshot = spark.read.schema(schemas.RESERVATIONS).parquet(snapshot_path)

    write_once(occupancy.room_overview(t.rooms, snapshot, REPORT_DAY, 180), f"{base}/room_overview")
    write_once(revenue.revenue_report(snapshot, REPORT_YEAR), f"{base}/revenue_report")
    return snapshot


def nightly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nightly close over the folder's tables; returns the new snapshot."""
    return run_nightly_close(spark, data_dir)


def double_booking_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve upcoming double bookings and write the reservations with their new rooms.

    Under the folder's store, in ``double_bookings/<delivery>``: ``moves`` lists
    every stay that must move, ``unplaced`` those for which no room is left,
    and ``reservations`` the whole table with the new rooms.  The delivered
    table stays as it is.  Returns the moves.
    """
    name = delivery(spark, data_dir, "rooms", "reservations")
    folder = f"{store_dir(spark, data_dir)}/double_bookings/{name}"
    t = Tables(spark, data_dir)
    if not committed(spark, f"{folder}/moves"):
        write_once(repair.repair_double_bookings(t.reservations, t.rooms, REPORT_DAY, DORMITORIES), f"{folder}/moves")
    moves = _read(spark, f"{folder}/moves")
    write_once(moves.where("new_room is null"), f"{folder}/unplaced")
    write_once(repair.with_moves(t.reservations, moves), f"{folder}/reservations")
    return moves


def nightly_rate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn whole-stay amounts stored as nightly rates into nightly rates.

    Under the folder's store, in ``nightly_rates/<delivery>``: ``repaired``
    holds every reservation once with its mended rate, ``revenue_report`` the
    revenue that follows from them.  The delivered table stays as it is.
    Returns the repaired reservations.
    """
    folder = f"{store_dir(spark, data_dir)}/nightly_rates/{delivery(spark, data_dir, 'rooms', 'reservations')}"
    if not committed(spark, f"{folder}/repaired"):
        t = Tables(spark, data_dir)
        write_once(pricing.nightly_rates(t.reservations, t.rooms), f"{folder}/repaired")
    repaired = _read(spark, f"{folder}/repaired")
    write_once(revenue.revenue_report(repaired, REPORT_YEAR), f"{folder}/revenue_report")
    return repaired


def shareable_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stays in groups too large to pick out a guest.

    Under the folder's store, in ``shareable_stays/<delivery>``: ``groups``
    for outside readers, and ``left_out`` with the number of stays in none.
    Returns the groups.
    """
    folder = f"{store_dir(spark, data_dir)}/shareable_stays/{delivery(spark, data_dir, 'rooms', 'reservations')}"
    if not (committed(spark, f"{folder}/groups") and committed(spark, f"{folder}/left_out")):
        t = Tables(spark, data_dir)
        groups, left_out = sharing.shareable_stays(t.reservations, t.rooms)
        write_once(groups, f"{folder}/groups")
        write_once(left_out, f"{folder}/left_out")
    return _read(spark, f"{folder}/groups")


# The same results stated in DuckDB SQL for the nightly close: cancellations first,
# then offers and bookings against what remains, codes after every earlier one.

NIGHTLY_CLOSE_SQL = (
    "WITH status AS ("
    + cancellations.CANCELLATION_STATUS_SQL
    + "),\nremaining AS (SELECT * FROM reservations WHERE code NOT IN "
    "(SELECT code FROM status WHERE status = 'cancelled')),\n"
    + availability.BOOKINGS_SQL[len("WITH "):].replace("SELECT 1 FROM reservations v", "SELECT 1 FROM remaining v")
    + "\nSELECT " + ", ".join(RESERVATION_COLUMNS) + " FROM remaining\nUNION ALL\nSELECT "
    + ", ".join(RESERVATION_COLUMNS) + " FROM bookings"
)

BOOKING_BATCH_SQL = availability.BOOKINGS_SQL + "\nSELECT * FROM bookings"
