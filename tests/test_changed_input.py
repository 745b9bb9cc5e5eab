"""Stored features and models follow the tables they were made from."""
import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq

from retinaspark.plans import training
from retinaspark.plans.features import feature_table

from helpers import TABLES, data_root


def writable_copy(name: str, target: str) -> str:
    """A copy of a data folder without the original's permissions."""
    os.mkdir(target)
    for table in TABLES:
        shutil.copyfile(f"{data_root()}/{name}/{table}.parquet", f"{target}/{table}.parquet")
    return target


def test_features_and_models_follow_their_input(spark, scratch):
    d = writable_copy("sf0.01", f"{scratch}/data")
    before = feature_table(spark, d).count(), sum(r.n for r in training.fit_naive_bayes(spark, d).collect())
    scored = training.predict(spark, d).count()
    features = pq.read_table(f"{d}/image_features.parquet")
    pq.write_table(features.slice(0, features.num_rows // 2), f"{d}/image_features.parquet")
    assert 0 < feature_table(spark, d).count() < before[0]
    assert 0 < sum(r.n for r in training.fit_naive_bayes(spark, d).collect()) < before[1]
    assert 0 < training.predict(spark, d).count() < scored


def test_comparing_learners_leaves_the_saved_model_alone(spark, scratch):
    d = writable_copy("sf0.001", f"{scratch}/data")
    training.train_ovr_from_manifest(spark, d)
    folder = Path(training._models_dir(spark, d, "train_ovr_from_manifest").removeprefix("file:"))
    saved = {f: f.stat().st_mtime_ns for f in folder.rglob("*")}
    training.compare_learners(spark, d).collect()
    assert saved and saved == {f: f.stat().st_mtime_ns for f in folder.rglob("*")}
    assert training.score_saved_model(spark, d).count() > 0
