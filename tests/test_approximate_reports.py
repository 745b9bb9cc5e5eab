"""Approximate reports stay within their error bounds of the exact values."""

import math

import pytest

from retinaspark.plans import score_reports

from helpers import data_root, duck


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_distinct_images_within_five_percent(spark, folder):
    d = f"{data_root()}/{folder}"
    exact = dict(((m, s), n) for m, s, n in duck(d).execute(
        "SELECT model, split, COUNT(DISTINCT image_id) FROM scoring_log GROUP BY ALL").fetchall())
    got = {(r.model, r.split): r.images for r in score_reports.approx_images_scored(spark, d).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_confidence_quantiles_within_rank_error(spark, folder):
    d = f"{data_root()}/{folder}"
    con = duck(d)
    confs = {}
    for m, c in con.execute("SELECT model, list_max(probability) FROM (SELECT DISTINCT * FROM scoring_log) "
                            "WHERE probability IS NOT NULL").fetchall():
        confs.setdefault(m, []).append(c)
    for r in score_reports.confidence_quantiles(spark, d).collect():
        vals = sorted(confs[r.model])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_sampled_accuracy_within_bound(spark, folder):
    d = f"{data_root()}/{folder}"
    exact = dict(duck(d).execute(
        "SELECT model, AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FROM "
        "(SELECT DISTINCT ON (score_id) * FROM scoring_log) WHERE model <> 'tree_regressor' "
        "AND split = 'test' AND label IS NOT NULL AND prediction IS NOT NULL GROUP BY model").fetchall())
    rows = score_reports.sampled_accuracy_estimate(spark, d).collect()
    assert {r.model for r in rows} == set(exact)
    for r in rows:
        if r.sampled:
            assert abs(r.estimate - float(exact[r.model])) <= 3 * math.sqrt(0.25 / r.sampled)
        else:
            assert r.estimate is None
