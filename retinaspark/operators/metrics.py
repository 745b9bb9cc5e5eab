"""Classification and regression metrics as tables.

All classification metrics derive from one confusion table, counts per
(keys, label, prediction), so the predictions are scanned once whatever the
number of metrics. Per class c: precision = tp/predicted, recall = tp/actual,
F1 = 2PR/(P+R), each 0 on a zero denominator; weighted figures weigh class c
by actual_c / n, so weighted recall equals accuracy.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(pred: DataFrame, keys: Sequence[str] = (), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (keys, label, prediction) that occur: column ``n``."""
    return (pred.groupBy(*keys, F.col(label).alias("label"), F.col(prediction).cast("double").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def classification_metrics(pred: DataFrame, keys: Sequence[str] = (), label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """Per keys: n, accuracy, error, weighted_precision, weighted_recall, weighted_f1."""
    return metrics_from_confusion(confusion_counts(pred, keys, label, prediction), keys)


def metrics_from_confusion(conf: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Metrics from a confusion table with columns keys, label, prediction, n.

    Each confusion cell counts once for its true class (actual, and tp on
    the diagonal) and once for its predicted class (predicted), so per-class
    totals come from one aggregation over the small confusion table, with no
    join.
    """
    keys = list(keys)
    hit = F.when(F.col("label").cast("double") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))
    sides = F.explode(F.array(
        F.struct(F.col("label").cast("double").alias("c"), F.col("n").alias("actual"), hit.alias("tp"),
                 F.lit(0).cast("bigint").alias("predicted")),
        F.struct(F.col("prediction").alias("c"), F.lit(0).cast("bigint").alias("actual"),
                 F.lit(0).cast("bigint").alias("tp"), F.col("n").alias("predicted"))))
    per_class = (conf.select(*keys, sides.alias("s")).select(*keys, "s.*")
                 .groupBy(*keys, "c").agg(F.sum("actual").alias("actual"), F.sum("tp").alias("tp"),
                                          F.sum("predicted").alias("predicted")))
    p = _safe_div(F.col("tp"), F.col("predicted"))
    r = _safe_div(F.col("tp"), F.col("actual"))
    per_class = per_class.select(*keys, "actual", "tp", p.alias("p"), r.alias("r"))
    per_class = per_class.withColumn(
        "f1", _safe_div(2 * F.col("p") * F.col("r"), F.col("p") + F.col("r")))
    agg = per_class.groupBy(*keys).agg(
        F.sum("actual").alias("n"), F.sum("tp").alias("_tp"),
        F.sum(F.col("actual") * F.col("p")).alias("_wp"),
        F.sum(F.col("actual") * F.col("r")).alias("_wr"),
        F.sum(F.col("actual") * F.col("f1")).alias("_wf"))
    acc = _safe_div(F.col("_tp"), F.col("n"))
    return agg.select(
        *keys, F.col("n").cast("bigint").alias("n"), acc.alias("accuracy"), (1 - acc).alias("error"),
        _safe_div(F.col("_wp"), F.col("n")).alias("weighted_precision"),
        _safe_div(F.col("_wr"), F.col("n")).alias("weighted_recall"),
        _safe_div(F.col("_wf"), F.col("n")).alias("weighted_f1"))


def accuracy_table(pred: DataFrame, keys: Sequence[str] = (), label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """Per keys: n, accuracy, error."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("int")
    agg = pred.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("_hit"))
    acc = _safe_div(F.col("_hit"), F.col("n"))
    return agg.select(*keys, "n", acc.alias("accuracy"), (1 - acc).alias("error"))


def rmse_table(pred: DataFrame, keys: Sequence[str] = (), label: str = "label",
               prediction: str = "prediction") -> DataFrame:
    """Per keys: n and root mean squared error of prediction - label."""
    d = F.col(prediction).cast("double") - F.col(label).cast("double")
    return pred.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(d * d)).alias("rmse"))


def row_cross_entropy(probability: str = "probability", label: str = "label"):
    """-ln(max(p, 1e-15)) with p the probability at position ``label`` (from 0)."""
    p = F.try_element_at(F.col(probability), F.col(label).cast("int") + 1)
    return -F.log(F.greatest(p, F.lit(1e-15)))


def cross_entropy_table(pred: DataFrame, keys: Sequence[str] = (), probability: str = "probability",
                        label: str = "label") -> DataFrame:
    """Per keys: n and mean categorical cross-entropy."""
    return pred.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                   F.avg(row_cross_entropy(probability, label)).alias("cross_entropy"))


def score_summary(runs: DataFrame, keys: Sequence[str], value: str = "accuracy") -> DataFrame:
    """Per keys: number of runs, mean and population standard deviation of ``value``."""
    return runs.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"),
                                   F.avg(value).alias("mean_accuracy"),
                                   F.stddev_pop(value).alias("std_accuracy"))
