"""Guest segments: k-means over how often, how long and for how much guests stay."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.session import ensure_checkpoint_dir

MEASURES = ("stays", "nights", "spent")
SEGMENTS = 5
CELL = 0.25
FURTHEST = 8.0
STARTS = 30
LEAST_GAIN = 1e-4


def _scaled(guests: DataFrame) -> DataFrame:
    """``guests`` with x0, x1, x2: each measure's logarithm, shifted and scaled to mean 0 and deviation 1."""
    logs = guests.select("*", *[F.log1p(F.greatest(F.col(m), F.lit(0)).cast("double")).alias(f"l{i}") for i, m in enumerate(MEASURES)])
    moments = logs.agg(*[f(f"l{i}") for i in range(len(MEASURES)) for f in (F.avg, F.stddev_pop)]).first()
    scaled = logs
    for i in range(len(MEASURES)):
        mean, spread = moments[2 * i], moments[2 * i + 1]
        # rounding leaves a constant measure a spread just above 0
        scaled = scaled.withColumn(f"x{i}", (F.col(f"l{i}") - mean) / spread if spread and spread > 1e-9 else F.lit(0.0))
    return scaled.drop(*[f"l{i}" for i in range(len(MEASURES))])


def _cells(points: DataFrame, size: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean and number of the guests in each cell of a grid; cells beyond FURTHEST deviations are one."""
    edge = [F.floor(F.greatest(F.least(F.col(f"x{i}"), F.lit(FURTHEST)), F.lit(-FURTHEST)) / size).alias(f"c{i}") for i in range(3)]
    found = points.groupBy(*edge).agg(F.count(F.lit(1)), *[F.avg(f"x{i}") for i in range(3)]).orderBy("c0", "c1", "c2").collect()
    table = np.array([tuple(r)[3:] for r in found], float)
    return table[:, 1:], table[:, 0]


def starting_centres(means: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Centres of the best of STARTS weighted k-means runs, each from spread-out starting points."""
    pick, best = np.random.default_rng(1), (np.inf, means[:k])
    for _ in range(STARTS):
        centres = means[[pick.choice(len(means), p=weights / weights.sum())]]
        while len(centres) < k:
            gap = ((means[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1) * weights
            centres = np.vstack([centres, means[pick.choice(len(means), p=gap / gap.sum())]])
        for _ in range(50):
            far = ((means[:, None] - centres[None]) ** 2).sum(axis=2)
            own = far.argmin(axis=1)
            moved = np.array([np.average(means[own == j], axis=0, weights=weights[own == j]) if (own == j).any() else centres[j] for j in range(k)])
            if np.allclose(moved, centres):
                break
            centres = moved
        cost = (far.min(axis=1) * weights).sum()
        if cost < best[0]:
            best = cost, centres
    return best[1]


def _nearest(centres: np.ndarray) -> Column:
    """(distance, number) of the nearest centre."""
    return F.least(*[F.struct(
        sum((F.col(f"x{i}") - float(c[i])) ** 2 for i in range(3)).alias("away"), F.lit(j).alias("segment")) for j, c in enumerate(centres)])


def guest_segments(guests: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """``guests`` (stays, nights and spent per guest) with their ``segment``, 1 to ``k`` by falling mean of ``spent``.

    Guests are first counted in a grid of a quarter deviation, whose size is
    bounded however many there are.  Clustering the cells many times over gives
    good starting centres; these are then fitted to all guests, round by round,
    until the squared distances fall by less than 0.01 %.  A centre without
    guests moves to the one furthest from its own.  Guests with equal measures
    share a segment, and with fewer than ``k`` different ones there are as many
    segments as these.
    """
    ensure_checkpoint_dir(guests.sparkSession)
    points = _scaled(guests.checkpoint(eager=True)).checkpoint(eager=True)
    different = points.select("x0", "x1", "x2").distinct().limit(k).count()
    if not different:
        return guests.withColumn("segment", F.lit(1))
    means, weights = _cells(points, size := CELL)
    while len(means) < different:
        means, weights = _cells(points, size := size / 8)
    centres, before = starting_centres(means, weights, different), np.inf
    while True:
        placed = points.withColumn("near", _nearest(centres))
        found = placed.groupBy("near.segment").agg(
            F.sum("near.away").alias("cost"), F.avg("spent").alias("spent"), F.array(*[F.avg(f"x{i}") for i in range(3)]).alias("mean"),
            F.max(F.struct("near.away", F.array("x0", "x1", "x2").alias("x"))).alias("furthest")).collect()
        cost, used = sum(r.cost for r in found), {r.segment for r in found}
        if len(used) == different and cost >= before * (1 - LEAST_GAIN):
            break
        centres, before = centres.copy(), cost if len(used) == different else np.inf
        for r in found:
            centres[r.segment] = r["mean"]
        furthest = sorted(found, key=lambda r: -r.furthest.away)
        for j, r in zip(sorted(set(range(different)) - used), furthest, strict=False):
            centres[j] = r.furthest.x
    order = {r.segment: n for n, r in enumerate(sorted(found, key=lambda r: (-r.spent, r.segment)), 1)}
    number = F.element_at(F.array(*[F.lit(order[j]) for j in range(different)]), F.col("near.segment") + 1)
    return placed.select(*guests.columns, number.cast("int").alias("segment"))
