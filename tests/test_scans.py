"""The distributed scans agree with a brute-force answer when groups span partitions."""

import random
import statistics

from pyspark.sql import functions as F

from innsight.functions.ranking import dense_row_numbers
from innsight.functions.scans import scan_before, sliding_median, sliding_neighbours


def test_scan_before_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for code in range(600):
        group = "HOT" if code % 3 else f"g{code % 11}"
        rows.append((group, rnd.randint(0, 50), code, rnd.choice([None, rnd.randint(0, 100)])))
    df = spark.createDataFrame(rows, "grp string, day int, code int, val int")
    got = {
        r["code"]: (r["best"], r["prev_code"])
        for r in scan_before(
            df, ["grp"], ["day", "code"], max_of={"best": "val"}, previous={"prev_code": "code"}, partitions=7
        ).collect()
    }
    by_group = {}
    for g, d, c, v in rows:
        by_group.setdefault(g, []).append((d, c, v))
    for g, items in by_group.items():
        items.sort()
        for k, (d, c, v) in enumerate(items):
            earlier = [x[2] for x in items[:k] if x[2] is not None]
            want_best = max(earlier) if earlier else None
            want_prev = items[k - 1][1] if k else None
            assert got[c] == (want_best, want_prev), (g, c)


def test_sliding_neighbours_across_blocks(spark):
    rnd = random.Random(3)
    rows = [(code * 3, rnd.randint(0, 1000)) for code in range(237)]
    df = spark.createDataFrame(rows, "code long, v int")
    got = {r["code"]: sorted(r["near"]) for r in sliding_neighbours(df, "code", "v", 5, 4, out="near", block_rows=17).collect()}
    for k, (code, _) in enumerate(rows):
        want = sorted([v for _, v in rows[max(0, k - 5):k]] + [v for _, v in rows[k + 1:k + 5]])
        assert got[code] == want, code


def test_dense_row_numbers_are_consecutive(spark):
    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000)
    got = [r["rn"] for r in dense_row_numbers(df, ["k"], partitions=6).orderBy("k").collect()]
    assert got == list(range(1, 1001))
    assert statistics.mean(got) == 500.5


def test_interval_chains_match_brute_force(spark):
    from innsight.functions.scans import interval_chains

    rnd = random.Random(11)
    rows = []
    for code in range(500):
        grp = "HOT" if code % 4 else f"g{code % 5}"
        start = rnd.randint(0, 300)
        rows.append((grp, code, start, start + rnd.randint(1, 9)))
    df = spark.createDataFrame(rows, "grp string, code int, s int, e int")
    got = {r["code"]: (r["chain"]["start"], r["chain"]["tiebreak"]) for r in interval_chains(df, ["grp"], "s", "e", "code", partitions=9).collect()}
    by_group = {}
    for g, c, s, e in rows:
        by_group.setdefault(g, []).append((s, c, e))
    for items in by_group.values():
        items.sort()
        latest, head = None, None
        for s, c, e in items:
            if latest is None or s > latest:
                head = (s, c)
            latest = e if latest is None else max(latest, e)
            assert got[c] == head, c


def test_number_by_rank_across_blocks(spark):
    from innsight.functions.ranking import number_by_rank

    rnd = random.Random(2)
    rows = [(g, r) for g in range(4) for r in rnd.sample(range(1, 400), 60 if g else 200)]
    df = spark.createDataFrame(rows, "g int, r long")
    got = {(x["g"], x["r"]): x["n"] for x in number_by_rank(df, "g", "r", name="n", block=17).collect()}
    for g in range(4):
        ranks = sorted(r for gg, r in rows if gg == g)
        for i, r in enumerate(ranks):
            assert got[(g, r)] == i + 1


def test_sliding_median_across_blocks(spark):
    rows = [(i * 3, (i * 7919) % 101 - 50) for i in range(60)]
    df = spark.createDataFrame(rows, "code long, v int")
    got = {r["code"]: r["mid"] for r in sliding_median(df, "code", "v", 5, 4, out="mid", block_rows=17).collect()}
    values = [v for _, v in rows]
    near = [sorted(values[max(0, i - 5):i] + values[i + 1:i + 5]) for i in range(60)]
    assert got == {rows[i][0]: x[(len(x) + 1) // 2 - 1] for i, x in enumerate(near)}
    assert [r["median"] for r in sliding_median(df.limit(1), "code", "v", 5, 4).collect()] == [None]
