"""Ordered scans within groups that may be very large.

A plain ``Window.partitionBy(group).orderBy(...)`` puts each group in one
task, so a room or guest holding a third of all rows would stall the job.
Here rows are range-partitioned on (group, order), which splits a hot group
over many tasks; the lineage is cut with a reliable checkpoint so partition
numbers are stable; each task scans its own slice; and a small table with
one summary row per (partition, group) carries values across partition
borders.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import ensure_checkpoint_dir


def _fixed(df: DataFrame, group: list[str], order: list[str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, *order]
    fixed = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    return fixed.withColumn("_pid", F.spark_partition_id())


def scan_before(
    df: DataFrame,
    group: list[str],
    order: list[str],
    max_of: dict[str, str] | None = None,
    previous: dict[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add, per row, values taken over the earlier rows of its group.

    ``max_of`` maps an output name to a column whose maximum over all
    earlier rows of the group is wanted (null for the first row).
    ``previous`` maps an output name to a column whose value on the
    immediately preceding row is wanted.  ``order`` must be a total order
    within each group.
    """
    max_of = max_of or {}
    previous = previous or {}
    fixed = _fixed(df, group, order, partitions)
    local = Window.partitionBy("_pid", *group).orderBy(*order)
    earlier = local.rowsBetween(Window.unboundedPreceding, -1)
    scanned = fixed
    for out, c in max_of.items():
        scanned = scanned.withColumn(f"_lm_{out}", F.max(c).over(earlier))
    for out, c in previous.items():
        scanned = scanned.withColumn(f"_lp_{out}", F.lag(c).over(local))
    scanned = scanned.withColumn("_first", F.row_number().over(local) == 1)

    last_struct = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c).alias(f"_v_{n}") for n, c in previous.items()])
    summary = fixed.groupBy("_pid", *group).agg(
        *[F.max(c).alias(f"_sm_{out}") for out, c in max_of.items()],
        F.max(last_struct).alias("_last"),
    )
    across = Window.partitionBy(*group).orderBy("_pid")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "_pid",
        *group,
        *[F.max(f"_sm_{out}").over(before).alias(f"_cm_{out}") for out in max_of],
        *[F.lag(F.col(f"_last._v_{n}")).over(across).alias(f"_cp_{n}") for n in previous],
    )
    joined = scanned.join(carry, ["_pid", *group], "left")
    outs: list[Column] = []
    for out in max_of:
        outs.append(F.greatest(F.col(f"_lm_{out}"), F.col(f"_cm_{out}")).alias(out))
    for n in previous:
        outs.append(F.when(F.col("_first"), F.col(f"_cp_{n}")).otherwise(F.col(f"_lp_{n}")).alias(n))
    return joined.select(*df.columns, *outs)


def _blocks(df: DataFrame, order: str, before: int, after: int, block_rows: int) -> DataFrame:
    """Rows with their global position ``_pos``, in blocks of ``block_rows``.

    Rows near a block edge are copied into the neighbouring block (not
    ``_home`` there), so that every row has its neighbours in its own block.
    """
    from innsight.functions.ranking import dense_row_numbers

    numbered = dense_row_numbers(df, [order], name="_pos")
    block = F.floor((F.col("_pos") - 1) / block_rows)
    offset = (F.col("_pos") - 1) - block * block_rows
    home = numbered.withColumn("_block", block).withColumn("_home", F.lit(True))
    halo_next = numbered.where((block_rows - 1 - offset) < before).withColumn("_block", block + 1).withColumn("_home", F.lit(False))
    halo_prev = numbered.where(offset < after).withColumn("_block", block - 1).withColumn("_home", F.lit(False))
    return home.unionByName(halo_next).unionByName(halo_prev)


def sliding_neighbours(
    df: DataFrame,
    order: str,
    value: str,
    before: int,
    after: int,
    out: str = "neighbours",
    block_rows: int = 100_000,
) -> DataFrame:
    """Add an array of ``value`` from the ``before`` rows preceding and ``after``
    rows following each row in one global ``order`` (the row itself left out).

    Each window runs over one bounded block of rows.
    """
    rows = _blocks(df, order, before, after, block_rows)
    w = Window.partitionBy("_block").orderBy("_pos")
    prev_vals = F.collect_list(value).over(w.rowsBetween(-before, -1))
    next_vals = F.collect_list(value).over(w.rowsBetween(1, after))
    return (
        rows.withColumn(out, F.concat(prev_vals, next_vals))
        .where("_home")
        .drop("_block", "_home", "_pos")
    )


def sliding_median(
    df: DataFrame,
    order: str,
    value: str,
    before: int,
    after: int,
    out: str = "median",
    block_rows: int = 100_000,
) -> DataFrame:
    """Add the median of the int column ``value`` over the same rows as :func:`sliding_neighbours`.

    For an even number of neighbours it is the lower middle value, without any
    it is null.  All medians of a block are taken at once from sorted arrays.
    """
    columns = df.columns

    def medians(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(table.column("_pos").to_numpy())))
        values, n = table.column(value).to_numpy(), table.num_rows
        beyond = np.iinfo(np.int32).max
        padded = np.concatenate([np.full(before, beyond), values, np.full(after, beyond)]).astype(np.int32)
        near = np.lib.stride_tricks.sliding_window_view(padded, before + 1 + after)
        at = np.arange(n)
        count = np.minimum(at, before) + np.minimum(n - 1 - at, after)
        found = np.empty(n, np.int32)
        for i in range(0, n, 8192):
            ordered = np.sort(np.delete(near[i:i + 8192], before, axis=1), axis=1)
            middle = np.maximum((count[i:i + 8192] + 1) // 2 - 1, 0)
            found[i:i + 8192] = ordered[np.arange(len(ordered)), middle]
        return table.select(columns).append_column(out, pa.array(found, mask=count == 0)).filter(table.column("_home"))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return _blocks(df, order, before, after, block_rows).groupBy("_block").applyInArrow(medians, f"{kinds}, `{out}` int")


def interval_chains(
    df: DataFrame, group: list[str], start: str, end: str, tiebreak: str, partitions: int | None = None
) -> DataFrame:
    """Label each interval with the chain of touching or overlapping intervals it belongs to.

    Within a group, in (start, tiebreak) order, an interval opens a new
    chain when its start is after the latest end seen so far.  Adds
    ``chain``: a struct (start, tiebreak) of the chain's first interval.
    One range partitioning serves both steps: the latest end before each
    row, then the last chain opening up to each row, each carried across
    partition borders by a per-(partition, group) summary.
    """
    order = [start, tiebreak]
    fixed = _fixed(df, group, order, partitions)
    local = Window.partitionBy("_pid", *group).orderBy(*order)
    earlier = local.rowsBetween(Window.unboundedPreceding, -1)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    across = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)

    ends = fixed.groupBy("_pid", *group).agg(F.max(end).alias("_s_end"))
    end_carry = ends.select("_pid", *group, F.max("_s_end").over(across).alias("_c_end"))
    prev_end = F.greatest(F.max(end).over(earlier), F.col("_c_end"))
    flagged = (
        fixed.join(end_carry, ["_pid", *group], "left")
        .withColumn("_prev_end", prev_end)
        .withColumn("_opens", F.col("_prev_end").isNull() | (F.col(start) > F.col("_prev_end")))
        .withColumn("_key", F.when(F.col("_opens"), F.struct(F.col(start).alias("start"), F.col(tiebreak).alias("tiebreak"))))
    )
    keys = flagged.groupBy("_pid", *group).agg(F.max("_key").alias("_s_key"))
    key_carry = keys.select("_pid", *group, F.max("_s_key").over(across).alias("_c_key"))
    labelled = flagged.withColumn("_l_key", F.max("_key").over(upto)).join(key_carry, ["_pid", *group], "left")
    return labelled.select(*df.columns, F.coalesce("_l_key", "_c_key").alias("chain"))
