"""Document quality by hierarchical empirical Bayes: text evidence, its path and its host.

A logistic classifier on surface counts, fitted to a bounded labelled sample,
gives each text its own evidence.  Grouped sums then estimate how good the
other texts of its host are, and of its path within the host.  Each level is
shrunk towards the one above (path to host, host to all texts) by as many
pseudo-texts as the spread between groups warrants, so a sparse site says
little and a large one speaks for itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.line_rules import clean_lines
from innsight.llm.rows import written

SAMPLE_PER_CLASS = 5_000
KEEP = 0.5
MOST_PSEUDO_TEXTS = 1e6


def _features(counts: DataFrame) -> dict[str, Column]:
    """Surface measures of a text, each between 0 and about 3."""
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "short": F.exp(-F.col("n_words") / 40.0),
        "symbols": F.least(F.col("n_symbols") / letters * 10, F.lit(3.0)),
        "repeated": F.col("n_repeat_words") / words,
        "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "lost": F.col("lost_share"),
        "long_words": F.least(letters / words / 10, F.lit(3.0)),
    }


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with an intercept first, by Newton steps with a ridge penalty."""
    design = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(design.shape[1])
    penalty = np.diag([1e-6, *[0.5] * x.shape[1]])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - penalty @ weights
        weights += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty, slope)
    return weights


def _logit(p: Column) -> Column:
    safe = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(safe / (1 - safe))


def _pseudo_texts(groups: DataFrame, mean: str) -> float:
    """Texts that the level above counts for: variance within groups over variance between them."""
    row = groups.where("n > 1").agg(
        F.sum("n"), F.count(F.lit(1)), F.sum(F.col("squares") - F.col("total") * F.col("total") / F.col("n")),
        F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - F.col(mean), F.lit(2))),
    ).first()
    n, count, within, between = (float(x or 0) for x in row)
    if n <= count or count < 2:
        return MOST_PSEUDO_TEXTS
    noise = within / (n - count)
    spread = (between - count * noise) / n
    return min(noise / spread, MOST_PSEUDO_TEXTS) if spread > 0 else MOST_PSEUDO_TEXTS


def site_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, allowed: Column | None = None
) -> DataFrame:
    """doc_id, text_score, host_mean, path_mean, score and kept for every row of ``docs``.

    ``host`` and ``path`` are expressions over ``docs``; a null is a group of
    its own.  ``labels`` (doc_id, quality) is learnt from where ``allowed``
    holds, at most SAMPLE_PER_CLASS rows a class.  Without labels of both
    classes every text has the same evidence.  Null and empty texts are
    scored as texts without words.  Other columns of ``docs`` are ignored.
    """
    site = F.struct(host.alias("host"), path.alias("path"), F.col("doc_id").alias("doc_id"))
    counts = clean_lines(docs.select(site.alias("site"), "text"), "site")
    table = written(counts.select("site.*", *[c.alias(n) for n, c in _features(counts).items()]), "quality_features")
    names = table.columns[3:]

    marks = labels.where((F.lit(True) if allowed is None else allowed) & F.col("quality").isNotNull())
    marks = marks.groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    picked = [marks.where(F.col("good") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for v in (0, 1)]
    sample = table.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").groupBy("doc_id").agg(
        F.max("good").alias("good"), *[F.max(n).alias(n) for n in names]).orderBy("doc_id").toPandas()
    if sample["good"].nunique() == 2:
        weights = _fit(sample[names].to_numpy(float), sample["good"].to_numpy(float))
    else:
        weights = np.zeros(len(names) + 1)

    odds = sum((F.col(n) * float(w) for n, w in zip(names, weights[1:], strict=True)), F.lit(float(weights[0])))
    scored = table.select("doc_id", "host", "path", (1 / (1 + F.exp(-odds))).alias("text_score"))
    sums = (F.count(F.lit(1)).alias("n"), F.sum("text_score").alias("total"),
            F.sum(F.col("text_score") * F.col("text_score")).alias("squares"))
    paths = written(scored.groupBy("host", "path").agg(*sums), "quality_paths")
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    whole = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    overall = float(whole if whole is not None else 0.5)
    host_weight = _pseudo_texts(hosts.withColumn("all", F.lit(overall)), "all")
    hosts = hosts.select(F.col("host").alias("h"), F.col("n").alias("host_n"), F.col("total").alias("host_total"))
    joined = paths.join(hosts, F.col("host").eqNullSafe(F.col("h"))).drop("h")
    path_weight = _pseudo_texts(joined.withColumn("above", F.col("host_total") / F.col("host_n")), "above")

    sites = joined.select(F.col("host").alias("h"), F.col("path").alias("p"), "n", "total", "host_n", "host_total")
    rows = scored.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
    own = F.col("text_score")  # a text's own evidence counts once, so its groups leave it out
    host_mean = (F.col("host_total") - own + host_weight * overall) / (F.col("host_n") - 1 + host_weight)
    path_mean = (F.col("total") - own + path_weight * F.col("host_mean")) / (F.col("n") - 1 + path_weight)
    score = 1 / (1 + F.exp(-(_logit(own) + _logit(F.col("path_mean")) - _logit(F.lit(overall)))))
    return rows.withColumn("host_mean", host_mean).withColumn("path_mean", path_mean).withColumn("score", score).select(
        "doc_id", "text_score", "host_mean", "path_mean", "score", (F.col("score") >= KEEP).alias("kept"))
