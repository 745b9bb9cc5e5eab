"""Reports over the score log: metrics, drift and stability of deployed models.

Every report counts each scoring event once (repeated deliveries are
identical), projects only the columns it needs before de-duplicating, and
aggregates with partial (map-side) combining, so the control image that makes
up a large share of the log never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash
from ..operators.metrics import (classification_metrics, confusion_counts, cross_entropy_table,
                                 rmse_table, score_summary as summarize_runs)
from ..session import read_table
from ..sources.scores import REGRESSOR, classifier_rows, event_day, scoring_events

CONTROL_IMAGE = "ctrl_000001_left"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_log")


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, error and class-weighted precision, recall and F1 per model and split."""
    ev = scoring_events(_log(spark, data_dir), "model", "split", "label", "prediction")
    return classification_metrics(classifier_rows(ev), ["model", "split"])


MODEL_METRICS_SQL = """
WITH ev AS (SELECT DISTINCT ON (score_id) * FROM scoring_log),
r AS (SELECT model, split, CAST(label AS DOUBLE) AS label, prediction FROM ev
      WHERE model <> 'tree_regressor' AND split IN ('train', 'test')
        AND label IS NOT NULL AND prediction IS NOT NULL),
conf AS (SELECT model, split, label, prediction, COUNT(*) AS n FROM r GROUP BY ALL),
actual AS (SELECT model, split, label AS c, SUM(n) AS actual,
                  SUM(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp
           FROM conf GROUP BY ALL),
predicted AS (SELECT model, split, prediction AS c, SUM(n) AS predicted FROM conf GROUP BY ALL),
pc AS (SELECT COALESCE(a.model, p.model) AS model, COALESCE(a.split, p.split) AS split,
              COALESCE(actual, 0) AS actual, COALESCE(tp, 0) AS tp, COALESCE(predicted, 0) AS predicted
       FROM actual a FULL JOIN predicted p ON a.model = p.model AND a.split = p.split AND a.c = p.c),
m AS (SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS p,
                CASE WHEN actual > 0 THEN tp / actual ELSE 0 END AS r FROM pc),
m2 AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f FROM m)
SELECT model, split, CAST(SUM(actual) AS BIGINT) AS n,
       SUM(tp) / SUM(actual) AS accuracy, 1 - SUM(tp) / SUM(actual) AS error,
       SUM(actual * p) / SUM(actual) AS weighted_precision,
       SUM(actual * r) / SUM(actual) AS weighted_recall,
       SUM(actual * f) / SUM(actual) AS weighted_f1
FROM m2 GROUP BY model, split
"""


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion table: rows per model, split, true label and predicted class."""
    ev = scoring_events(_log(spark, data_dir), "model", "split", "label", "prediction")
    conf = confusion_counts(classifier_rows(ev), ["model", "split"])
    return conf.select("model", "split", F.col("label").cast("int").alias("label"),
                       F.col("prediction").cast("int").alias("prediction"), "n")


CONFUSION_METRICS_SQL = """
WITH ev AS (SELECT DISTINCT ON (score_id) * FROM scoring_log)
SELECT model, split, CAST(label AS INTEGER) AS label, CAST(prediction AS INTEGER) AS prediction,
       COUNT(*) AS n
FROM ev WHERE model <> 'tree_regressor' AND split IN ('train', 'test')
  AND label IS NOT NULL AND prediction IS NOT NULL
GROUP BY model, split, label, prediction
"""


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of the grade regressor per split."""
    ev = scoring_events(_log(spark, data_dir), "model", "split", "label", "prediction")
    rows = ev.where((F.col("model") == REGRESSOR) & F.col("split").isin("train", "test")
                    & F.col("label").isNotNull() & F.col("prediction").isNotNull())
    return rmse_table(rows, ["split"])


RMSE_SQL = """
WITH ev AS (SELECT DISTINCT ON (score_id) * FROM scoring_log)
SELECT split, COUNT(*) AS n, SQRT(AVG((prediction - label) * (prediction - label))) AS rmse
FROM ev WHERE model = 'tree_regressor' AND split IN ('train', 'test')
  AND label IS NOT NULL AND prediction IS NOT NULL
GROUP BY split
"""


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean categorical cross-entropy of logged class probabilities per model and split."""
    ev = scoring_events(_log(spark, data_dir), "model", "split", "label", "probability")
    rows = ev.where(F.col("split").isin("train", "test") & F.col("label").isNotNull()
                    & F.col("probability").isNotNull())
    return cross_entropy_table(rows, ["model", "split"])


CROSS_ENTROPY_SQL = """
WITH ev AS (SELECT DISTINCT ON (score_id) * FROM scoring_log)
SELECT model, split, COUNT(*) AS n,
       AVG(-LN(GREATEST(probability[label + 1], 1e-15))) AS cross_entropy
FROM ev WHERE split IN ('train', 'test') AND label IS NOT NULL AND probability IS NOT NULL
GROUP BY model, split
"""


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population spread of daily test accuracy per model."""
    ev = scoring_events(_log(spark, data_dir), "model", "split", "label", "prediction", "event_time")
    rows = classifier_rows(ev, splits=("test",))
    hit = (F.col("label").cast("double") == F.col("prediction")).cast("double")
    daily = rows.groupBy("model", event_day().alias("day")).agg(F.avg(hit).alias("accuracy"))
    return summarize_runs(daily, ["model"]).select(
        "model", F.col("days").cast("bigint").alias("days"), "mean_accuracy", "std_accuracy")


SCORE_SUMMARY_SQL = """
WITH ev AS (SELECT DISTINCT ON (score_id) * FROM scoring_log),
d AS (SELECT model, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
             AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS acc
      FROM ev WHERE model <> 'tree_regressor' AND split = 'test'
        AND label IS NOT NULL AND prediction IS NOT NULL
      GROUP BY ALL)
SELECT model, COUNT(*) AS days, AVG(acc) AS mean_accuracy, STDDEV_POP(acc) AS std_accuracy
FROM d GROUP BY model
"""


def control_image_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and day: how consistently the control image is graded.

    n, distinct predictions, the modal prediction (ties to the smallest) and
    the share of rows that agree with it.
    """
    ev = scoring_events(_log(spark, data_dir), "model", "image_id", "prediction", "event_time")
    rows = ev.where((F.col("image_id") == CONTROL_IMAGE) & F.col("prediction").isNotNull())
    per_value = rows.groupBy("model", event_day().alias("day"), "prediction").agg(
        F.count(F.lit(1)).alias("k"))
    out = per_value.groupBy("model", "day").agg(
        F.sum("k").alias("n"), F.count(F.lit(1)).alias("distinct_predictions"),
        F.max(F.struct(F.col("k"), (-F.col("prediction")).alias("neg"))).alias("mode"))
    return out.select("model", "day", F.col("n").cast("bigint").alias("n"),
                      F.col("distinct_predictions").cast("bigint").alias("distinct_predictions"),
                      (-F.col("mode.neg")).alias("modal_prediction"),
                      (F.col("mode.k") / F.col("n")).alias("agreement"))


CONTROL_IMAGE_STABILITY_SQL = """
WITH ev AS (SELECT DISTINCT ON (score_id) * FROM scoring_log),
v AS (SELECT model, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, prediction, COUNT(*) AS k
      FROM ev WHERE image_id = 'ctrl_000001_left' AND prediction IS NOT NULL GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY model, day ORDER BY k DESC, prediction) AS rk,
             SUM(k) OVER (PARTITION BY model, day) AS n,
             COUNT(*) OVER (PARTITION BY model, day) AS dp FROM v)
SELECT model, day, CAST(n AS BIGINT) AS n, dp AS distinct_predictions,
       prediction AS modal_prediction, k / n AS agreement
FROM r WHERE rk = 1
"""


def live_prediction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each predicted class among live scoring, per model and day."""
    ev = scoring_events(_log(spark, data_dir), "model", "split", "prediction", "event_time")
    rows = ev.where((F.col("split") == "live") & F.col("prediction").isNotNull()
                    & (F.col("model") != REGRESSOR))
    counts = rows.groupBy("model", event_day().alias("day"), "prediction").agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("model", "day"))
    return counts.select("model", "day", "prediction", "n", (F.col("n") / total).alias("share"))


LIVE_PREDICTION_MIX_SQL = """
WITH ev AS (SELECT DISTINCT ON (score_id) * FROM scoring_log),
c AS (SELECT model, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, prediction, COUNT(*) AS n
      FROM ev WHERE split = 'live' AND prediction IS NOT NULL AND model <> 'tree_regressor'
      GROUP BY ALL)
SELECT model, day, prediction, n, n / SUM(n) OVER (PARTITION BY model, day) AS share FROM c
"""


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged test predictions, once per scoring event: image, prediction and label."""
    ev = scoring_events(_log(spark, data_dir), "model", "split", "image_id", "prediction", "label")
    return ev.where(F.col("split") == "test").select("score_id", "model", "image_id", "prediction", "label")


PREDICTION_REPORT_SQL = """
SELECT DISTINCT score_id, model, image_id, prediction, label FROM scoring_log WHERE split = 'test'
"""


def approx_images_scored(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct images scored per model and split (HyperLogLog++).

    Sketches merge map-side, so no image ids are shuffled and repeated rows
    cost nothing extra; no de-duplication pass is needed.
    """
    log = _log(spark, data_dir).select("model", "split", "image_id")
    return log.groupBy("model", "split").agg(
        F.approx_count_distinct("image_id", rsd).cast("bigint").alias("images"))


def confidence_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of the top class probability per model.

    ``percentile_approx`` keeps a bounded summary per model (rank error at
    most n / accuracy) that merges map-side; n is exact.
    """
    ev = scoring_events(_log(spark, data_dir), "model", "probability")
    rows = ev.where(F.col("probability").isNotNull()).select(
        "model", F.array_max("probability").alias("conf"))
    q = F.percentile_approx("conf", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("model").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "model", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def sampled_accuracy_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                              seed: int = 7) -> DataFrame:
    """Test accuracy per model estimated from a sample of about ``fraction`` of scoring events.

    Each event is kept or dropped by a seeded hash of its score_id, so both
    copies of a repeated delivery share the decision; sampling therefore
    happens before de-duplication (copies are identical rows, so a distinct
    removes them) and only the sample is shuffled.
    """
    log = _log(spark, data_dir).select("score_id", "model", "split", "label", "prediction")
    sample = log.where(seeded_hash(seed, F.col("score_id")) < fraction).distinct()
    rows = sample.where((F.col("model") != REGRESSOR) & (F.col("split") == "test")
                        & F.col("label").isNotNull() & F.col("prediction").isNotNull())
    hit = (F.col("label").cast("double") == F.col("prediction")).cast("double")
    models = (log.where((F.col("model") != REGRESSOR) & (F.col("split") == "test")
                        & F.col("label").isNotNull() & F.col("prediction").isNotNull())
              .select("model").distinct())
    est = rows.groupBy("model").agg(F.count(F.lit(1)).alias("sampled"), F.avg(hit).alias("estimate"))
    return (models.join(est, "model", "left")
            .select("model", F.coalesce("sampled", F.lit(0)).cast("bigint").alias("sampled"), "estimate"))


def delivery_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and UTC day of event_time: events by delivery delay (ingest_time - event_time).

    Columns: n, under_1h, from_1h (1 to 24 hours), from_24h (24 to 72 hours),
    from_72h, max_delay_hours. The profile sizes the lateness that streaming
    jobs must accept.
    """
    ev = scoring_events(_log(spark, data_dir), "model", "event_time", "ingest_time")
    hours = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(3_600_000_000.0)
    rows = ev.select("model", event_day().alias("day"), hours.alias("h"))
    return rows.groupBy("model", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("h") < 1, 1)).alias("under_1h"),
        F.count(F.when((F.col("h") >= 1) & (F.col("h") < 24), 1)).alias("from_1h"),
        F.count(F.when((F.col("h") >= 24) & (F.col("h") < 72), 1)).alias("from_24h"),
        F.count(F.when(F.col("h") >= 72, 1)).alias("from_72h"),
        F.max("h").alias("max_delay_hours"))


DELIVERY_DELAY_PROFILE_SQL = """
WITH ev AS (SELECT DISTINCT ON (score_id) * FROM scoring_log),
r AS (SELECT model, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
             (epoch_us(ingest_time) - epoch_us(event_time)) / 3600000000.0 AS h FROM ev)
SELECT model, day, COUNT(*) AS n, COUNT(*) FILTER (WHERE h < 1) AS under_1h,
       COUNT(*) FILTER (WHERE h >= 1 AND h < 24) AS from_1h, COUNT(*) FILTER (WHERE h >= 24 AND h < 72) AS from_24h,
       COUNT(*) FILTER (WHERE h >= 72) AS from_72h, MAX(h) AS max_delay_hours
FROM r GROUP BY model, day
"""
