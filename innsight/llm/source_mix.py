"""Mixing sources to target weights by repeating and thinning documents.

Targets share out ``share`` times all words by weight; a source takes at most
``ceiling`` times its own words, and what it can't take goes to the others.
A source's rate is its target over its size: each of its documents is emitted
floor(rate) times, and once more with the fraction as probability.

That last copy is drawn from a hash, so reruns agree, and evenly: documents
of a source are ordered by size in cells, and the draws of successive cells
are spaced so that their sum stays within one document of its expectation.
Only counts of cells are ever shuffled, and a hot source has many cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.ranking import broadcast_if_small, dense_row_numbers
from innsight.llm.rows import saved

WEIGHTS = (5, 2, 1)
SHARE = 1.5
CEILING = 2.0
SALTS = 16
BROADCAST_CELLS = 200_000

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, ceiling: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size); sources weigh by code-point order, null last."""
    ranked = dense_row_numbers(sizes, [F.col("source").asc_nulls_last()], name="place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, len(weights)) + 1).cast("int"))
    ranked = saved(ranked.select("source", "source_size", weight.alias("weight")))
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    most = F.col("source_size") * F.lit(float(ceiling))
    level, full = 0.0, -1
    while True:  # each round the sources that are full give their excess to the rest
        capped = F.col("weight") * F.lit(level) >= most
        now, taken, left = ranked.agg(
            F.count(F.when(capped, 1)), F.sum(F.when(capped, most)), F.sum(F.when(~capped, F.col("weight")))).first()
        if now == full or not left:
            break
        level, full = (total - (taken or 0.0)) / left, now
    return ranked.select("source", "source_size", F.least(F.col("weight") * F.lit(level), most).alias("target"))


def _unit(seed: str, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the columns alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 30)) / float(1 << 30)


def mix_plan(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, ceiling: float = CEILING
) -> DataFrame:
    """``doc`` (a row of ``docs`` as a struct), size, source_size, target and copies, one row per row of ``docs``.

    ``docs`` needs doc_id, text and source; other columns, whatever their
    names, stay inside ``doc``.  A size is the number of words, 0 for a null
    or empty text.  Null is a source of its own.  A source without words
    has target 0 and no copies.  Equal rows draw alike.
    """
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "source",
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("draw"),
    ).withColumn("rung", F.floor(F.log2(F.col("size") + 1) * 4)).withColumn("salt", F.pmod("draw", F.lit(SALTS)))
    cells = saved(sized.groupBy("source", "rung", "salt").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("size").alias("words")))
    targets = source_targets(
        cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, ceiling)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    before = Window.partitionBy("source").orderBy("rung", "salt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part = F.col("rate") - F.floor("rate")
    upto = F.floor(part * F.col("upto") + F.col("start"))
    since = F.floor(part * (F.col("upto") - F.col("docs")) + F.col("start"))
    drawn = (
        cells.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("rate", rate).withColumn("start", _unit("start", F.col("source")))
        .withColumn("upto", F.sum("docs").over(before))  # one row per cell: a few thousand at most in a source
        .select(F.col("source").alias("s"), F.col("rung").alias("r"), F.col("salt").alias("t"), "source_size", "target",
                F.floor("rate").alias("whole"), ((upto - since) / F.col("docs")).alias("chance"))
    )
    on = F.col("source").eqNullSafe(F.col("s")) & (F.col("rung") == F.col("r")) & (F.col("salt") == F.col("t"))
    extra = _unit("copy", F.col("draw")) < F.col("chance")
    return sized.join(broadcast_if_small(saved(drawn), BROADCAST_CELLS), on).select(
        "doc", "size", "source_size", "target", (F.col("whole") + extra.cast("long")).alias("copies"))


def mix_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_plan` says, with the columns of ``docs``."""
    return mix_plan(docs, **options).where("copies > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
