"""Keeping grades and the models that give them trustworthy: calibration, releases and second looks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash
from ..functions.labels import NUM_CLASSES
from ..operators.calibration import calibrate, fit_calibration
from ..operators.metrics import cross_entropy_table
from ..operators.releases import in_use, release
from ..session import job_dir, read_table
from ..sources.features import DEFAULT_FEATURIZER, FEATURE_WIDTH
from ..sources.filesystem import read_file, write_file
from ..sources.manifests import valid_lines
from ..sources.scores import REGRESSOR, event_day, scoring_events
from .sql_common import LINES_CTE, with_ctes


def _grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first usable line of each image over all manifests: image_id, manifest, seq, label."""
    lines = valid_lines(read_table(spark, data_dir, "grade_manifest"))
    first = F.min(F.struct("seq", "manifest", "label")).alias("line")
    return lines.groupBy("image_id").agg(first).select("image_id", "line.manifest", "line.seq", "line.label")


GRADES_CTE = """
grades AS (SELECT key AS image_id, arg_min(manifest, (seq, manifest)) AS manifest, MIN(seq) AS seq,
                  arg_min(label, (seq, manifest)) AS label FROM valid GROUP BY key)"""


def calibrate_ovr_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities for the logged test scores of one-vs-rest models, which log none themselves.

    Half of the images, by seeded hash, fit the calibration; the events of the others get
    probabilities from it. The calibration is saved per model and class, and the mean
    cross-entropy per model is stored beside it.
    """
    finite = F.forall("raw_scores", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    log = read_table(spark, data_dir, "scoring_log").where(
        F.col("model").startswith("ovr_") & (F.col("split") == "test") & F.col("label").between(0, NUM_CLASSES - 1)
        & (F.size("raw_scores") == NUM_CLASSES) & finite)
    events = scoring_events(log, "model", "image_id", "label", "raw_scores")
    events = events.withColumn("fits", seeded_hash(0, F.col("image_id")) < 0.5).checkpoint()
    folder = job_dir(spark, "calibrate_ovr_scores", data_dir)
    models = fit_calibration(events.where("fits"), f"{folder}/curves")
    out = calibrate(events.where("not fits").select("score_id", "model", F.col("label").cast("int").alias("label"), "raw_scores"),
                    f"{folder}/curves", models).drop("raw_scores").checkpoint()
    cross_entropy_table(out, ["model"]).write.mode("overwrite").parquet(f"{folder}/cross_entropy")
    return out


def suspect_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest grades that most models contradict with one and the same other grade, for a doctor to look at again.

    Each classifier of all five grades has one vote per image, its latest prediction.
    """
    log = read_table(spark, data_dir, "scoring_log").where(
        ~F.col("model").isin("binary_logreg", REGRESSOR) & F.col("prediction").isin(*map(float, range(NUM_CLASSES))))
    latest = F.max(F.struct("event_time", "score_id", "prediction")).alias("last")
    votes = log.groupBy("image_id", "model").agg(latest).groupBy("image_id", F.col("last.prediction").cast("int").alias("suggested"))
    tally = votes.agg(F.count(F.lit(1)).alias("votes")).groupBy("image_id").agg(
        F.max(F.struct("votes", "suggested")).alias("most"), F.sum("votes").alias("models"))
    return (tally.where(F.col("most.votes") * 2 > F.col("models")).join(_grades(spark, data_dir), "image_id")
            .where(F.col("most.suggested") != F.col("label"))
            .select("image_id", "manifest", "seq", F.col("label").alias("grade"), "most.suggested", "most.votes", "models"))


SUSPECT_GRADES_SQL = with_ctes(LINES_CTE, GRADES_CTE) + """
, ballots AS (
  SELECT image_id, model, arg_max(prediction, (event_time, score_id))::INTEGER AS vote FROM scoring_log
  WHERE model NOT IN ('binary_logreg', 'tree_regressor') AND prediction IN (0, 1, 2, 3, 4) GROUP BY ALL),
tally AS (SELECT image_id, vote, COUNT(*) AS votes, SUM(COUNT(*)) OVER (PARTITION BY image_id)::BIGINT AS models
          FROM ballots GROUP BY image_id, vote)
SELECT image_id, manifest, seq, label AS grade, vote AS suggested, votes, models
FROM tally JOIN grades USING (image_id) WHERE 2 * votes > models AND vote <> label
"""


def _save_nightly(counts: np.ndarray, sums: np.ndarray, folder: str) -> None:
    """Naive Bayes parameters of all grades in one small file."""
    prior = np.log((counts + 1) / (counts.sum() + 2))
    likelihood = np.log((sums + 1) / (sums.sum(axis=1, keepdims=True) + sums.shape[1]))
    table = pa.table({"label": range(len(counts)), "n": counts, "log_prior": prior, "log_likelihood": likelihood.tolist()})
    content = pa.BufferOutputStream()
    pq.write_table(table, content)
    write_file(f"{folder}/naive_bayes.parquet", content.getvalue().to_pybytes())


def nightly_model_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the grade model every night on all vectors so far, release it, and grade the next day's vectors with it.

    An image counts with its latest vector of earlier days. Only what each day changes in
    the counts and sums per grade is computed, in one pass over the vectors; the
    nights then add up these few numbers. Returns day, n_train, n, correct and accuracy.
    """
    usable = F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x) & (x >= 0) & (x < float("inf")))
    vectors = (read_table(spark, data_dir, "image_features")
               .where((F.col("featurizer") == DEFAULT_FEATURIZER) & (F.size("features") == FEATURE_WIDTH) & usable)
               .select("image_id", "computed_at", F.col("features").cast("array<double>").alias("x")).distinct()
               .join(_grades(spark, data_dir).select("image_id", "label"), "image_id")
               .withColumn("day", event_day("computed_at")).checkpoint())

    # one row per image and day, so no image has more rows than there are days
    latest = vectors.groupBy("image_id", "label", "day").agg(F.max_by("x", "computed_at").alias("x"))
    latest = latest.withColumn("old", F.lag("x").over(Window.partitionBy("image_id").orderBy("day")))
    change = [F.sum(F.col("x")[j] - F.coalesce(F.col("old")[j], F.lit(0.0))) for j in range(FEATURE_WIDTH)]
    changes = latest.groupBy("day", "label").agg(F.count_if(F.isnull("old")).alias("n"), F.array(*change).alias("sums")).collect()

    root = job_dir(spark, "nightly_model_releases", data_dir)
    counts, sums, nights = np.zeros(NUM_CLASSES, np.int64), np.zeros((NUM_CLASSES, FEATURE_WIDTH)), []
    for day in sorted({r["day"] for r in changes}):
        if counts.sum():
            release(root, day.isoformat(), lambda folder: _save_nightly(counts, sums, folder))
            model = pq.read_table(pa.BufferReader(read_file(f"{in_use(root)}/naive_bayes.parquet"))).to_pylist()
            nights.append((day, sum(c["n"] for c in model), [(c["label"], c["log_prior"], c["log_likelihood"]) for c in model]))
        for r in changes:
            if r["day"] == day:
                counts[r["label"]] += r["n"]
                sums[r["label"]] = np.maximum(sums[r["label"]] + r["sums"], 0)

    models = spark.createDataFrame(
        nights, "day date, n_train bigint, grades array<struct<label:int,log_prior:double,log_likelihood:array<double>>>")

    def score(grade):
        products = F.zip_with("x", grade["log_likelihood"], lambda x, w: x * w)
        total = F.aggregate(products, grade["log_prior"], lambda so_far, p: so_far + p)
        return F.struct(total.alias("score"), (-grade["label"]).alias("smaller_first"))

    given = -F.array_max(F.transform("grades", score))["smaller_first"]
    graded = vectors.join(F.broadcast(models), "day")  # one row per day
    return (graded.groupBy("day", "n_train").agg(F.count(F.lit(1)).alias("n"), F.count_if(given == F.col("label")).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n")))


NIGHTLY_MODEL_RELEASES_SQL = with_ctes(LINES_CTE, GRADES_CTE) + """
, vectors AS (
  SELECT DISTINCT image_id, label, computed_at, CAST(computed_at AT TIME ZONE 'UTC' AS DATE) AS day, features::DOUBLE[] AS x
  FROM image_features JOIN grades USING (image_id)
  WHERE featurizer = 'pooled_cnn_v1' AND len(features) = 32
    AND len(list_filter(features, lambda v: v >= 0 AND isfinite(v))) = 32),
days AS (SELECT DISTINCT day FROM vectors),
fitted AS (SELECT days.day, image_id, label, arg_max(x, computed_at) AS x
           FROM days JOIN vectors v ON v.day < days.day GROUP BY days.day, image_id, label),
sizes AS (SELECT day, COUNT(*) AS n_train FROM fitted GROUP BY day),
classes AS (SELECT day, n_train, c::INTEGER AS c FROM sizes, range(5) r(c)),
priors AS (SELECT s.day, s.c, LN((COUNT(f.label) + 1) / (n_train + 2)) AS prior
           FROM classes s LEFT JOIN fitted f ON f.day = s.day AND f.label = s.c GROUP BY s.day, s.c, n_train),
sums AS (SELECT s.day, s.c, j, COALESCE(SUM(f.x[j]), 0) AS total
         FROM classes s CROSS JOIN range(1, 33) p(j) LEFT JOIN fitted f ON f.day = s.day AND f.label = s.c GROUP BY s.day, s.c, j),
weights AS (SELECT day, c, j, LN((total + 1) / (SUM(total) OVER (PARTITION BY day, c) + 32)) AS w FROM sums),
models AS (SELECT day, c, prior, list(w ORDER BY j) AS w FROM weights JOIN priors USING (day, c) GROUP BY day, c, prior),
graded AS (SELECT v.day, v.image_id, v.computed_at, v.label,
                  arg_max(c, (prior + list_dot_product(x, w), -c)) AS given
           FROM vectors v JOIN models m ON m.day = v.day GROUP BY ALL)
SELECT day, n_train, COUNT(*) AS n, COUNT(*) FILTER (given = label) AS correct, COUNT(*) FILTER (given = label) / COUNT(*) AS accuracy
FROM graded JOIN sizes USING (day) GROUP BY day, n_train
"""
