import hashlib
import math

import numpy as np
import pytest

from innsight.llm.jobs import vector_codes, whitened_embeddings
from innsight.llm.vector_codes import compress_vectors, nearest, restore_vectors
from innsight.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, label int, x string, code string, `a.b` int"


def kept_rows(table):
    return [r for r in table.collect() if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)]


def plain_codes(rows, parts=16, entries=64):
    """(code, error) of each row and all codebooks, by comparing every part with every entry."""
    points = np.array([[math.floor(256 * c) for c in r.embedding] for r in rows]).reshape(len(rows), parts, -1)
    first = sorted(range(len(rows)), key=lambda i: rows[i].vec_id)[:entries]
    books, codes, errors = [], [], 0
    for p in range(parts):
        book = points[first, p]
        for step in range(3):
            far = ((points[:, p, None] - book[None]) ** 2).sum(axis=2)
            code = far.argmin(axis=1)
            if step < 2:
                book = np.array([
                    [math.floor(v) for v in points[code == k, p].sum(axis=0) / (code == k).sum()] if (code == k).any() else book[k]
                    for k in range(len(book))])
        books.append(book)
        codes.append(code)
        errors = errors + far.min(axis=1)
    return np.array(codes).T, errors, np.array(books)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_codes_equal_a_comparison_with_every_entry(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = kept_rows(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes, errors, books = plain_codes(rows)
    by_label = {}
    for row, error in zip(rows, errors):
        by_label[row.label] = by_label.get(row.label, 0) + error
    digest = hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    wanted = sorted((r.vec_id, bytes(c.tolist()).hex(), e, by_label[r.label], digest) for r, c, e in zip(rows, codes, errors))
    assert sorted(map(tuple, vector_codes(spark, folder).collect())) == wanted


def test_balls_find_the_nearest_entry_and_the_lower_index_on_ties():
    pick = np.random.default_rng(3)
    for spread in (2, 9, 400):
        points, entries = pick.integers(-spread, spread, (700, 3)), pick.integers(-spread, spread, (40, 3))
        entries[7] = entries[3]
        far = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        found, distance = nearest(points, entries, pick.integers(0, 40, 700))
        assert (found == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


# Made-up vectors: nulls, infinite entries, repeated rows and keys, a null key.
ODD = [
    (1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [math.nan, 1.0]), (5, [math.inf, 0.0]), (6, [1.0, 2.0]), (6, [1.0, 2.0]),
    (None, [-3.0, 0.5]), (7, [0.25, -0.5]), (7, [4.0, 4.0]),
]


def odd_vectors(spark, rows=ODD):
    return spark.createDataFrame([(k, v, None, "x", "y", 1) for k, v in rows], SCHEMA)


def test_codes_of_odd_rows(spark):
    codes = compress_vectors(odd_vectors(spark), parts=2, entries=3)
    assert sorted(str(r.key) for r in codes.rows.collect()) == ["1", "6", "6", "7", "7", "None"]
    assert codes.codebooks.shape == (2, 3, 1)
    assert compress_vectors(odd_vectors(spark, ODD[1:5]), parts=2).rows.count() == 0
    with pytest.raises(ValueError):
        compress_vectors(odd_vectors(spark), parts=3)
    with pytest.raises(ValueError):
        compress_vectors(odd_vectors(spark, [(1, [1.0, 2.0]), (2, [1.0])]), parts=1)


def test_restored_vectors_are_near(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/embeddings.parquet")
    restored = {r.key: np.array(r.vector) for r in restore_vectors(compress_vectors(table)).collect()}
    rows = table.collect()
    error = sum(((np.array(r.embedding) - restored[r.vec_id]) ** 2).sum() for r in rows)
    assert error < 0.5 * sum((np.array(r.embedding) ** 2).sum() for r in rows)


def check_whitened(rows, found, components=16):
    """Compare with numpy's covariance of the distinct vectors."""
    x = np.array([[math.floor(64 * c) for c in r.embedding] for r in rows], np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.sum(axis=0) / len(fit)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == len(rows) * min(components, x.shape[1])
    by_key = {}
    for r in found:
        by_key.setdefault((r.vec_id, r.component), []).append(r)
    signs = {}
    for row, v in zip(rows, x):
        deviation = sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, fit.sum(axis=0)))
        for c in range(min(components, x.shape[1])):
            r = min(by_key[row.vec_id, c + 1], key=lambda r: abs(r.deviation - deviation))
            assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
            assert abs(r.explained - values[c] / values.sum()) < 1e-9
            white = (v - mean) @ axes[:, c] / math.sqrt(values[c])
            if abs(white) > 1e-6:
                sign = signs.setdefault(c, math.copysign(1, white * r.whitened))
                assert abs(r.whitened - sign * white) < 1e-6


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_whitened_embeddings_equal_a_plain_covariance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = kept_rows(spark.read.parquet(f"{folder}/embeddings.parquet"))
    check_whitened(rows, whitened_embeddings(spark, folder).collect())


def test_whitening_of_odd_rows(spark):
    found = whiten(odd_vectors(spark)).collect()
    rows = [r for r in kept_rows(odd_vectors(spark))]
    check_whitened(rows, found)
    assert whiten(odd_vectors(spark, ODD[1:5])).count() == 0
    one = whiten(odd_vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert len(one) == 4 and {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in one} == {(1, 0, None, None, 0.0)}
    line = whiten(odd_vectors(spark, [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [5.0, 10.0])])).collect()
    assert {(r.component, r.whitened is None) for r in line} == {(1, False), (2, True)}


def test_large_entries_stay_exact(spark):
    rows = odd_vectors(spark, [(1, [3e7, 1.0]), (2, [-3e7, 2.0]), (3, [0.0, 5.0]), (4, [1.0, 7.5])])
    check_whitened(rows.collect(), whiten(rows).collect())
