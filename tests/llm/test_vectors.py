"""Vector searches against brute force, with ties, copies and unusable vectors."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from retinaspark.llm import nearest, topk

BAD = [(1000, None), (1001, [float("nan"), 1.0, 2.0]), (1002, [None, 1.0, 2.0]), (1003, []), (1004, [float("inf"), 0.0, 0.0])]


def vectors(spark, extra=()):
    x = np.random.default_rng(5).normal(size=(300, 3)).round(1).tolist()  # coarse values make ties
    rows = [*enumerate(x), *BAD, *extra]
    return spark.createDataFrame([(i, v, 1, 2.0) for i, v in rows], "vec_id long, embedding array<double>, rank int, score double"), dict(enumerate(x))


def expected(x, measure, k, sign):
    for q in (i for i in x if i % 50 == 0):
        best = sorted((sign * measure(np.array(x[q]), np.array(x[i])), i) for i in x if i != q)[:k]
        yield from ((q, rank, i, sign * s) for rank, (s, i) in enumerate(best, 1))


def test_highest_products(spark):
    table, x = vectors(spark)
    found = topk.highest_products(table, F.col("vec_id") % 50 == 0, k=7, scale=1024).collect()
    product = lambda a, b: int(np.floor(a * 1024) @ np.floor(b * 1024))
    assert sorted(map(tuple, found)) == sorted(expected(x, product, 7, -1))


def test_nearest_vectors_skip_zero(spark):
    table, x = vectors(spark, [(400, [0.0, 0.0, 0.0])])
    found = nearest.nearest_vectors(table, F.col("vec_id") % 50 == 0, k=7).collect()
    near = sorted(expected(x, lambda a, b: float(np.sqrt(((a - b) ** 2).sum())), 7, 1))
    assert [tuple(r)[:3] for r in sorted(found)] == [r[:3] for r in near]
    assert np.allclose([r.score for r in sorted(found)], [r[3] for r in near], rtol=1e-12)


@pytest.mark.parametrize("search", [lambda t, q: nearest.nearest_vectors(t, q, k=7), lambda t, q: topk.highest_products(t, q, k=7, scale=1024)])
def test_repeated_rows_count_once(spark, search):
    table, _ = vectors(spark)
    asks = F.col("vec_id") % 50 == 0
    once = sorted(search(table, asks).collect())
    assert sorted(search(table.union(table), asks).collect()) == once
    other = spark.createDataFrame([(50, [9.0, 9.0, 9.0], 1, 2.0)], table.schema)
    shared = search(table.union(other), F.col("vec_id") == 50).collect()
    assert sorted(r["rank"] for r in shared) == sorted([*range(1, 8)] * 2)
    assert {r for r in once if r.query_id == 50} < set(shared)


def test_few_and_no_vectors(spark):
    table, _ = vectors(spark)
    for search in (lambda t: nearest.nearest_vectors(t, F.lit(True), k=5), lambda t: topk.highest_products(t, F.lit(True), k=5, scale=8)):
        assert search(table.where("vec_id < 3")).count() == 6
        assert search(table.where("false")).count() == 0
