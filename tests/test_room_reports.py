"""Rate card, nightly rates, room kinds and shareable stays, against SQL and made-up rows."""

import pytest

from innsight.operators import room_kinds
from innsight.sources.tables import load_table
from tests.oracle import assert_same


@pytest.fixture(params=["odd", "small"])
def tables(request, spark, odd_dir, sf_small):
    folder = odd_dir if request.param == "odd" else sf_small
    return folder, load_table(spark, folder, "rooms"), load_table(spark, folder, "reservations")


def test_room_kinds(tables):
    folder, rooms, reservations = tables
    assert_same(room_kinds.room_overview_by_decor(rooms, reservations), folder, room_kinds.ROOM_OVERVIEW_BY_DECOR_SQL)
