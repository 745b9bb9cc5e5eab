"""Calibrated scores and model releases. Scores and models built here are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retinaspark.operators.calibration import calibrate, fit_calibration
from retinaspark.operators.releases import in_use, release, releases
from retinaspark.plans.grading import calibrate_ovr_scores
from retinaspark.session import job_dir

from helpers import data_root


def curve(scores, right):
    """Distinct scores and their fitted values, by merging neighbours that are out of order."""
    blocks = []
    for s in sorted(set(scores)):
        hits = [r for x, r in zip(scores, right) if x == s]
        blocks.append([[s], sum(hits), len(hits)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            points, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + points, blocks[-1][1] + total, blocks[-1][2] + n]
    return [s for b in blocks for s in b[0]], [b[1] / b[2] for b in blocks for _ in b[0]]


def expected(fitting, others):
    out = {}
    for r in others:
        mine = [f for f in fitting if f.model == r.model]
        if mine:
            p = np.array([np.interp(r.raw_scores[c], *curve([f.raw_scores[c] for f in mine], [int(f.label == c) for f in mine]))
                          for c in range(5)])
            out[r.score_id] = p / p.sum() if p.sum() else np.full(5, 0.2)
    return out


@pytest.mark.parametrize("factor", [1.0, 2.0])
def test_curves_fit_scores_with_ties_and_zero_sums(spark, scratch, factor):
    rng = np.random.default_rng(2)
    rows = [(i, f"ovr/{i % 2}", int(rng.integers(0, 4)), (rng.integers(-4, 5, 5) / 4).tolist()) for i in range(120)]
    rows += [(200, "ovr/0", 1, [-9.0] * 5), (201, "ovr/2", 1, [0.0] * 5)]
    table = spark.createDataFrame(rows, "score_id long, model string, label int, raw_scores array<double>")
    fitting, others = table.where("score_id < 80"), table.where("score_id >= 80")
    want = expected(fitting.collect(), others.collect())
    scaled = F.transform("raw_scores", lambda x: x * factor)
    models = fit_calibration(fitting.withColumn("raw_scores", scaled), scratch)
    got = {r.score_id: r.probability for r in calibrate(others.withColumn("raw_scores", scaled), scratch, models).collect()}
    assert got.keys() == want.keys() and 201 not in got
    assert all(np.allclose(got[i], want[i], atol=1e-12) for i in want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_logged_scores(spark, folder):
    d = f"{data_root()}/{folder}"
    log = spark.read.parquet(f"{d}/scoring_log.parquet").where("model like 'ovr_%' and split = 'test' and label between 0 and 4")
    rows = {r.score_id: r for r in log.collect() if r.raw_scores and len(r.raw_scores) == 5
            and all(x is not None and np.isfinite(x) for x in r.raw_scores)}.values()
    import hashlib
    fits = {r.score_id: int(hashlib.md5(f"0:{r.image_id}".encode()).hexdigest()[:8], 16) / 2**32 < 0.5 for r in rows}
    want = expected([r for r in rows if fits[r.score_id]], [r for r in rows if not fits[r.score_id]])
    got = {r.score_id: r.probability for r in calibrate_ovr_scores(spark, d).collect()}
    assert got.keys() == want.keys() and got
    assert all(np.allclose(got[i], want[i], atol=1e-9) for i in want)
    report = spark.read.parquet(f"{job_dir(spark, 'calibrate_ovr_scores', d)}/cross_entropy").collect()
    assert sum(r.n for r in report) == len(got)


def test_a_broken_save_leaves_the_earlier_version_in_use(spark, scratch):
    root = f"file:{scratch}/models"
    save = lambda n: lambda folder: spark.range(n).write.mode("overwrite").parquet(folder)
    assert in_use(root) is None
    first = release(root, "monday", save(1))

    def breaks_off(folder):
        save(2)(folder)
        raise OSError("disk full")

    with pytest.raises(OSError):
        release(root, "tuesday", breaks_off)
    assert in_use(root) == first and spark.read.parquet(first).count() == 1
    second = release(root, "tuesday", save(3))
    assert in_use(root) == second and spark.read.parquet(second).count() == 3
    assert spark.read.parquet(first).count() == 1 and len(releases(root)) == 2
