"""Training in small batches: repeatable, resumable, and able to learn. All pixels are made up for the tests."""

import numpy as np
import pytest

from retinaspark.operators import batch_training as B
from retinaspark.plans.training import train_in_batches

from helpers import data_root

SCHEMA = "path string, image_id string, label int, pixels binary"


def pictures(spark, n, parts):
    """Pictures of 16 pixels whose brightness tells their class."""
    rng = np.random.default_rng(5)
    rows = [(f"p{i}", f"p{i}", i % 3, rng.integers(90 * (i % 3), 90 * (i % 3) + 70, 16).astype(np.uint8).tobytes()) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def test_gradient_equals_one_computed_in_one_piece(spark):
    rows = pictures(spark, 50, 4)
    weights = np.random.default_rng(1).normal(size=(17, 5))
    local = rows.collect()
    x = np.array([[(p / 255 - 0.5) for p in r.pixels] + [0.5] for r in local])
    p = np.exp(x @ weights)
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(50), [r.label for r in local]] -= 1
    assert np.allclose(B._gradient(rows, weights), x.T @ p / 50, atol=1e-5)


def test_weights_do_not_depend_on_partitions_and_training_resumes(spark, scratch, monkeypatch):
    first = B.fit_in_batches(pictures(spark, 75, 1), f"{scratch}/a", 16, epochs=2, steps=3)
    whole, calls = B._gradient, []

    def stops(rows, weights):
        calls.append(1)
        if len(calls) == 5:  # in the second epoch
            raise RuntimeError("stopped")
        return whole(rows, weights)

    monkeypatch.setattr(B, "_gradient", stops)
    with pytest.raises(RuntimeError):
        B.fit_in_batches(pictures(spark, 75, 6), f"{scratch}/b", 16, epochs=2, steps=3)
    again = B.fit_in_batches(pictures(spark, 75, 6), f"{scratch}/b", 16, epochs=2, steps=3)
    assert len(calls) == 5 + 3  # the first epoch is not repeated
    assert all((x == y).all() for x, y in zip(first, again, strict=True))
    dealt = spark.read.parquet(f"{scratch}/a/dealt")
    assert {r["count"] for r in dealt.groupBy("epoch", "batch").count().collect()} == {8}
    assert dealt.select("epoch", "batch", "step").distinct().count() == 2 * 9  # no batch is split over steps


def test_fewer_rows_than_a_batch_leave_the_weights_at_zero(spark, scratch):
    assert not np.any(B.fit_in_batches(pictures(spark, 7, 2), scratch, 16, epochs=1))


def test_held_out_images_are_graded_well(spark):
    rows = sorted(train_in_batches(spark, f"{data_root()}/sf0.1").collect())
    assert [r.epoch for r in rows] == [0, 1, 2]
    assert {r.n_test for r in rows} == {70} and {r.batches for r in rows} == {78}
    assert rows[-1].accuracy >= 0.8 and rows[-1].cross_entropy < 1
