from innsight import schemas
from innsight.sources.jdbc import SOURCE_COLUMNS, typed_reservations
from innsight.sources.tables import load_table


def test_operational_names_round_trip(spark, odd_dir):
    ours = load_table(spark, odd_dir, "reservations")
    back = {v: k for k, v in SOURCE_COLUMNS.items()}
    operational = ours.select(*[ours[c].cast("string").alias(back[c]) for c in ours.columns])
    typed = typed_reservations(operational)
    assert typed.schema == schemas.RESERVATIONS
    assert typed.exceptAll(ours).count() == 0 and ours.exceptAll(typed).count() == 0
