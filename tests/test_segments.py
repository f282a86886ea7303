from decimal import Decimal

import numpy as np
import pytest

from innsight.operators.segments import guest_segments


def scaled(rows):
    logs = np.log1p(np.maximum(np.array([[r.stays, r.nights, r.spent] for r in rows], float), 0))
    spread = logs.std(axis=0)
    return np.where(spread > 1e-9, (logs - logs.mean(axis=0)) / np.where(spread > 1e-9, spread, 1), 0)


def cost(points, segments):
    return sum(((points[segments == s] - points[segments == s].mean(axis=0)) ** 2).sum() for s in set(segments))


def test_few_different_guests(spark):
    """Made-up guests: equal ones, and fewer different ones than segments."""
    schema = "first_key string, last_key string, stays long, nights long, spent decimal(24,2)"
    rows = [("a", str(i), 1 + i % 3, 2, i % 3 * 100) for i in range(9)]
    found = guest_segments(spark.createDataFrame([(a, b, s, n, Decimal(m)) for a, b, s, n, m in rows], schema)).collect()
    assert sorted({(r.stays, r.segment) for r in found}) == [(1, 3), (2, 2), (3, 1)]
    assert guest_segments(spark.createDataFrame([], schema)).count() == 0
