"""Models: accuracy floors, save/load round trips, naive Bayes state equals a refit."""

import numpy as np
from pyspark.sql import functions as F

from retinaspark.operators import models as M
from retinaspark.plans import training
from retinaspark.streaming import jobs as streams

from helpers import data_root


def _sf(name="sf0.1"):
    return f"{data_root()}/{name}"


def test_saved_ovr_model_scores_held_out_rows_and_reloads_identically(spark):
    d = _sf()
    train = training.train_ovr_from_manifest(spark, d).first()
    assert train.n >= 50 and train.accuracy >= 0.8
    first = training.score_saved_model(spark, d)
    again = training.score_saved_model(spark, d)
    a = sorted((r.path, r.seq, r.prediction) for r in first.collect())
    assert a == sorted((r.path, r.seq, r.prediction) for r in again.collect())
    acc = np.mean([r.prediction == r.label for r in first.collect()])
    assert len(a) >= 50 and acc >= 0.8


def test_naive_bayes_predict_matches_its_parameters(spark):
    d = _sf("sf0.01")
    params = {r.label: r for r in training.fit_naive_bayes(spark, d).collect()}
    for r in training.predict(spark, d).collect()[:20]:
        rows = training.feature_table(spark, d).where(F.col("path") == r.path).first()
        x = np.array(rows.features, dtype=np.float64)
        raw = [params[c].log_prior + float(np.dot(x, params[c].log_likelihood)) for c in range(5)]
        assert np.allclose(raw, r.raw_scores, atol=1e-9)
        assert r.prediction == float(int(np.argmax(raw)))


def test_naive_bayes_parameters_match_mllib(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.functions import array_to_vector
    rows = [(0, [2.0, 0.0]), (0, [1.0, 1.0]), (1, [0.0, 3.0])]
    df = spark.createDataFrame(rows, "label int, features array<double>")
    p = {r.label: r for r in M.nb_params(M.nb_state(df, classes=2), 2).collect()}
    assert abs(np.exp(p[0].log_prior) - 3 / 5) < 1e-12
    assert np.allclose(np.exp(p[0].log_likelihood), [2 / 3, 1 / 3])
    assert np.allclose(np.exp(p[1].log_likelihood), [0.2, 0.8])
    bin_df = df.select((F.col("label") == 1).cast("double").alias("label"),
                       array_to_vector("features").alias("features"))
    model = NaiveBayes(smoothing=1.0).fit(bin_df)
    assert abs(model.pi[1] - p[1].log_prior) < 1e-12
    assert np.allclose(model.theta.toArray()[1], p[1].log_likelihood)


def test_update_equals_one_fit_on_both_batches(spark):
    d = _sf("sf0.01")
    updated = {r.label: r for r in training.update_naive_bayes(spark, d).collect()}
    rows = training.feature_table(spark, d)
    refit = {r.label: r for r in M.nb_params(M.nb_state(rows), 32).collect()}
    for c in range(5):
        assert updated[c].n == refit[c].n
        assert abs(updated[c].log_prior - refit[c].log_prior) < 1e-9
        assert np.allclose(updated[c].log_likelihood, refit[c].log_likelihood)


def test_folder_classifier_clears_floor_and_model_reloads(spark):
    d = _sf()
    out = {r.split: r for r in training.folder_classifier_train_test(spark, d).collect()}
    assert out["test"].n >= 50 and out["test"].accuracy >= 0.8
    assert abs(out["test"].weighted_recall - out["test"].accuracy) < 1e-12
    model = M.load_model(training.folder_model_path(spark, d))
    assert len(model.stages) == 2


def test_permuted_labels_fall_towards_chance(spark):
    d = _sf()
    rows = training.feature_table(spark, d)
    shuffled = rows.withColumn("label", (F.abs(F.hash("image_id")) % 5).cast("int"))
    split = training._train_test(shuffled)
    model = M.fit_pipeline(split.where("split = 'train'"), M.stored_vectors(), M.learner("ovr_logreg"))
    pred = model.transform(split.where("split = 'test'"))
    acc = pred.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc < 0.5


def test_stream_scoring_restart_adds_nothing(spark):
    d = _sf("sf0.01")
    first = sorted((r.path, r.prediction) for r in streams.stream_score_new_images(spark, d).collect())
    again = sorted((r.path, r.prediction) for r in streams.stream_score_new_images(spark, d).collect())
    assert first == again and len({p for p, _ in first}) == len(first)


def test_stream_dedup_restart_neither_loses_nor_repeats(spark):
    d = _sf("sf0.01")
    first = streams.stream_dedup_scores(spark, d).count()
    again = streams.stream_dedup_scores(spark, d)
    assert again.count() == first == again.select("score_id").distinct().count()


def test_feature_merge_in_batches_equals_one_merge(spark, scratch):
    from retinaspark.sources.features import latest_features, merge_latest
    rows = spark.read.parquet(f"{data_root()}/odd/image_features.parquet")
    target = f"{scratch}/current"
    parts = rows.randomSplit([0.3, 0.3, 0.4], seed=3)
    for p in parts[::-1]:
        merge_latest(spark, target, p, buckets=8)
    merge_latest(spark, target, rows, buckets=8)  # merging everything again changes nothing
    got = sorted((r.image_id, r.featurizer, r.computed_at) for r in spark.read.parquet(target).collect())
    exp = sorted((r.image_id, r.featurizer, r.computed_at) for r in latest_features(rows).collect())
    assert got == exp


def test_learner_jobs_clear_their_floors(spark):
    d = _sf()
    mlp = {r.split: r for r in training.fit_neural_classifier(spark, d).collect()}
    assert mlp["test"].n >= 50 and mlp["test"].accuracy >= 0.8
    folds = training.cross_validated_accuracy(spark, d).collect()
    assert len(folds) == 5 and all(r.accuracy >= 0.8 for r in folds if r.n >= 50)
    assert abs(folds[0].mean_accuracy - np.mean([r.accuracy for r in folds])) < 1e-12
    tree = {r.split: r for r in training.fit_tree_regressor(spark, d).collect()}
    assert tree["test"].n >= 50 and tree["test"].rmse <= 1.0 and tree["test"].accuracy >= 0.7
    demo = {r.split: r for r in training.binary_folder_demo(spark, d).collect()}
    assert demo["test"].accuracy >= 0.8


def test_compare_learners_floors_and_saved_models(spark):
    d = _sf()
    rows = training.compare_learners(spark, d).collect()
    assert {r.model for r in rows} == set(M.LEARNERS)
    for r in rows:
        assert abs(r.weighted_recall - r.accuracy) < 1e-12
        if r.split == "test" and r.n >= 50:
            assert r.accuracy >= (0.7 if r.model == "ovr_tree" else 0.8), r.model
    for name in M.LEARNERS:
        assert M.load_model(f"{training._models_dir(spark, d, 'compare_learners')}/{name}") is not None
