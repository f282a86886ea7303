"""Secrets in texts: known patterns, and strings that pass as random.

Patterns find assigned passwords and tokens, access keys and long hex runs.
Other long runs of letters and digits are judged by how random they look in
the encoding they seem to use (hex, base32 or base64): a chi-squared test of
uniform symbols, a runs test and a serial correlation test, combined into one
p-value that is uniform for truly random strings.

Short strings can't be told from random ones as surely as long ones.  So the
p-value a string needs is set for each band of lengths, from all texts: the
share of strings above it that aren't random, estimated from the excess over
a uniform distribution, must stay below :data:`FALSE_SHARE`.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.rows import written
from innsight.llm.words import slices, text_bytes

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
RUN = re.compile(r"[A-Za-z0-9+/_=-]+")
KINDS = ("assign", "access", "hex", "random")
MIN_RUN = 20
BINS = 20
FALSE_SHARE = 0.05

_KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
_RUN_BYTE = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"))
_ALPHABETS = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), "0123456789abcdef", str.lower),
    (re.compile(r"[A-Z2-7]+=*"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", str),
    (re.compile(r".*"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", str),
)
_SPANS = "array<struct<kind:string,start:int,end:int,p:double>>"


def _tail(z: float) -> float:
    """Chance of a standard normal value above ``z``."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(run: str) -> float:
    """Combined p-value of the test battery; near 0 for strings that can't be random."""
    alphabet, fold = next((a, f) for pattern, a, f in _ALPHABETS if pattern.fullmatch(run))
    codes = np.array([alphabet.find(c) for c in fold(run).rstrip("=").replace("-", "+").replace("_", "/")])
    codes = codes[codes >= 0]
    n, k = len(codes), len(alphabet)
    if n < 8:
        return 0.0
    counts = np.bincount(codes, minlength=k)
    chi = float((counts**2).sum() * k / n - n)
    uniform = _tail((chi - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n))
    high = codes >= k // 2
    ones = int(high.sum())
    if ones in (0, n):
        return 0.0
    expected = 1 + 2 * ones * (n - ones) / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    switches = 2 * _tail(abs(1 + int((high[1:] != high[:-1]).sum()) - expected) / spread)
    centred = codes - codes.mean()
    serial = 2 * _tail(abs(float((centred[1:] * centred[:-1]).sum() / (centred**2).sum())) * math.sqrt(n))
    # the Cauchy combination stays uniform although the tests aren't independent
    mean = sum(math.tan((0.5 - min(max(p, 1e-12), 1 - 1e-12)) * math.pi) for p in (uniform, switches, serial)) / 3
    return 0.5 - math.atan(mean) / math.pi


def spans_of(text: str, long_run: bool) -> list[tuple[str, int, int, float | None]]:
    """Pattern matches and other long runs, by start and then kind; positions are code points."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        found += [("assign", m.start(), m.end(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if long_run:
        found += [("access", m.start(), m.end(), None) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        runs = [m for m in RUN.finditer(text) if len(m[0]) >= MIN_RUN]
        found += [("hex", r.start() + m.start(), r.start() + m.end(), None)
                  for r in runs for m in HEX.finditer(r[0]) if len(m[0]) >= 24]
        known = sorted((s, e) for _, s, e, _ in found)
        starts, ends = [s for s, _ in known], list(accumulate((e for _, e in known), max, initial=0))
        # of the known spans that begin before the run ends, does any end after it begins?
        found += [("random", m.start(), m.end(), randomness(m[0])) for m in runs
                  if ends[bisect_left(starts, m.end())] <= m.start()]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _long_runs(column: pa.Array) -> np.ndarray:
    """Which texts have a run of MIN_RUN bytes that secrets are made of."""
    text = text_bytes(column)
    breaks = np.flatnonzero(~_RUN_BYTE[text.data])
    edges = np.sort(np.concatenate([breaks, text.offsets]))
    after = edges[:-1][np.diff(edges) >= MIN_RUN]
    found = np.zeros(text.rows, bool)
    found[text.row_of(after)] = True
    return found


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and ``secrets``, an array of (kind, start, end, p) by start and kind.

    ``p`` is null for pattern matches.  Null and empty texts have no secrets.
    Whole texts are searched; columns other than ``key`` and ``text`` are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("p", pa.float64())]))
        for batch in slices(batches, text):
            long = _long_runs(batch.column(text)).tolist()
            found = [spans_of(t or "", r) for t, r in zip(batch.column(text).to_pylist(), long, strict=True)]
            rows = [[dict(zip(("kind", "start", "end", "p"), s, strict=True)) for s in row] for row in found]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(rows, kind)], [key, "secrets"])

    rows = docs.select(key, text)
    found = written(rows.mapInArrow(search, f"`{key}` {rows.schema[key].dataType.simpleString()}, secrets {_SPANS}"), "secrets")
    counts = found.select(F.explode("secrets").alias("s")).where("s.kind = 'random'").groupBy(
        _band(F.col("s")).alias("band"), F.least(F.floor(F.col("s.p") * BINS), F.lit(BINS - 1)).alias("bin")).count()
    table = np.zeros((25, BINS))
    for row in counts.collect():  # at most 25 bands of BINS bins
        table[int(row["band"]), int(row["bin"])] = row["count"]
    limits = F.array(*[F.lit(x) for x in _thresholds(table)])

    def passes(s: Column) -> Column:
        return (s["kind"] != "random") | (s["p"] >= F.element_at(limits, (_band(s) + 1).cast("int")))

    return found.withColumn("secrets", F.filter("secrets", passes))


def _band(span: Column) -> Column:
    """Number from 0 to 24 of a span's length band, two bands for each doubling."""
    return F.least(F.floor(F.log2(span["end"] - span["start"]) * 2), F.lit(24))


def _thresholds(table: np.ndarray) -> list[float]:
    """Per length band the least p-value to accept; 2 where nothing may be accepted."""
    limits = []
    for counts in table:
        random = 2 * counts[BINS // 2:].sum()
        limit = 2.0
        for b in range(BINS - 1, -1, -1):
            accepted = counts[b:].sum()
            if accepted and accepted - random * (BINS - b) / BINS <= FALSE_SHARE * accepted:
                limit = b / BINS
        limits.append(limit)
    return limits
