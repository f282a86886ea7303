"""Row numbering that never puts a whole group in one task.

``row_number()`` over an unpartitioned window moves every row to a single
task.  :func:`dense_row_numbers` instead range-partitions and sorts the rows,
cuts the lineage with a reliable checkpoint so the partitioning is fixed,
numbers rows inside each partition and adds the sizes of the earlier
partitions (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_row_numbers(
    df: DataFrame,
    order: list[str | Column],
    name: str = "rn",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` (which must be a total order).

    The partitions are always written down first: range boundaries come from
    a sample, so two evaluations of one plan can cut the rows differently.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ensure_checkpoint_dir(spark)
    fixed = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = fixed.withColumn("_mid", mid)
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.coalesce("_offset", F.lit(0)) + F.col("_local") + 1)
        .drop("_mid", "_pid", "_local", "_offset")
    )


def number_within(df: DataFrame, group: str, order: list[str | Column], name: str = "option_no") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``group`` value, in ``order``.

    For groups of bounded size only: the window puts a group in one task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def number_by_rank(df: DataFrame, group: str, rank: str, name: str = "option_no", block: int = 100_000) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``group``, in order of the integer ``rank``.

    ``rank`` is an order-preserving integer (for example a room's position
    in the room table).  Rows are numbered inside (group, rank block)
    windows of at most ``block`` rows, and each block is offset by the
    sizes of the group's earlier blocks, so no window holds more than one
    block whatever the group's size.  The block sizes are read off the
    numbered rows themselves, which share their partitioning.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(rank) / block))
    local = blocked.withColumn(
        "_n", F.row_number().over(Window.partitionBy(group, "_blk").orderBy(rank))
    )
    sizes = local.groupBy(group, "_blk").agg(F.max("_n").alias("_size"))
    offsets = sizes.select(
        group, "_blk",
        F.coalesce(
            F.sum("_size").over(Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return local.join(offsets, [group, "_blk"]).withColumn(name, (F.col("_off") + F.col("_n")).cast("int")).drop(
        "_blk", "_n", "_off"
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df
