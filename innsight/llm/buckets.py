"""Groups of linked sets, found by comparing sets that share a bucket.

A similarity join puts sets that may link into common buckets.  Comparing all
members of a bucket grows with the square of its size, so this takes two
steps.  First every set meets a centre, the member of its buckets that has
least of its own: in a large group of similar texts that is the one nearest to
all others, and these links already join the group.  Then only sets that are
still in different groups meet, each pair once however many buckets it shares,
and only if their sizes allow a link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.components import components
from innsight.llm.rows import saved
from innsight.llm.shingle_sets import linked

FEW = 48
ALIKE = 1.03


def pairs_apart(members: DataFrame) -> DataFrame:
    """(a, b, root_a, root_b): members of a bucket with different roots that may link.

    ``members`` has bucket, class, root, n (the set's size) and most (the
    largest partner it may link with, if this is the first bucket, in an order
    common to all, that the two share).  A pair sharing several buckets is
    mostly given once: each class notes a FEW of its buckets, and where two
    have noted the same ones, only the least of these gives the pair.  Noted
    buckets allow partners up to the size ``upto``, so that none of them rules
    the pair out.
    """
    noted = members.groupBy("class").agg(
        F.max("n").alias("n"), F.max("most").alias("largest"), F.sort_array(F.collect_set(F.struct("bucket", "most"))).alias("all"),
    ).withColumn("upto", F.least("largest", F.ceil(F.col("n") * ALIKE)))
    noted = noted.select("class", "upto", F.slice(
        F.transform(F.filter("all", lambda x: x["most"] >= F.col("upto")), lambda x: x["bucket"]), 1, FEW).alias("few"))
    one = members.join(noted, "class")
    other = one.select("bucket", *[F.col(c).alias(f"{c}_b") for c in one.columns if c != "bucket"])
    first = F.coalesce(F.array_min(F.array_intersect("few", "few_b")), F.col("bucket"))
    return one.join(other, "bucket").where(
        (F.col("class") < F.col("class_b")) & (F.col("root") != F.col("root_b"))
        & (F.col("n") <= F.col("most_b")) & (F.col("n_b") <= F.col("most"))
        & ((F.col("n") > F.col("upto_b")) | (F.col("n_b") > F.col("upto")) | (first == F.col("bucket")))
    ).select(F.col("class").alias("a"), F.col("class_b").alias("b"), F.col("root").alias("root_a"), "root_b").distinct()


def with_root(df: DataFrame, roots: list[DataFrame], column: str = "class") -> DataFrame:
    """``df`` with the ``root`` of its ``column``: itself, unless it is linked."""
    df = df.withColumn("root", F.col(column))
    for level in roots:
        df = df.join(level.select(F.col("node").alias("root"), F.col("root").alias("_up")), "root", "left").withColumn(
            "root", F.coalesce("_up", "root")).drop("_up")
    return df


def linked_groups(members: DataFrame, stars: DataFrame, sets: DataFrame, percent: int) -> list[DataFrame]:
    """Groups of all classes that share a bucket and link, for :func:`with_root`.

    ``members`` has bucket, class, n and most, ``stars`` the pairs (a, b) of
    classes with centres, and ``sets`` the shingles of every class in these.
    """
    roots = components(saved(linked(stars, sets, percent)))
    placed = with_root(members, [roots])
    split = placed.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y")
    apart = saved(placed.join(split.select("bucket"), "bucket"))
    more = saved(linked(saved(pairs_apart(apart)), sets, percent))
    if more.isEmpty():
        return [roots]
    return [roots, components(more.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))]
