"""Turning raw scores of one-vs-rest models into class probabilities by isotonic regression.

Each class of each model gets a curve of its own: the non-decreasing function
of the raw score that fits best whether the class was right. Curves are MLlib
models, saved one by one, so that jobs on live scores load what was fitted here.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import NUM_CLASSES

#: Curves fitted at the same time.
PARALLEL = 8


def _curve(folder: str, model: str, c: int) -> str:
    return f"{folder}/{quote(model, safe='')}/class-{c}"


def fit_calibration(events: DataFrame, folder: str) -> list[str]:
    """Fit and save under ``folder`` a curve per model and class; return the models' names.

    ``events`` is a stored table with model, label and raw_scores, one finite score per class.
    """
    models = [r["model"] for r in events.select("model").distinct().orderBy("model").collect()]
    vectors = events.select("model", "label", array_to_vector("raw_scores").alias("scores"))

    def fit(job: tuple[str, int]) -> None:
        model, c = job
        rows = vectors.where(F.col("model") == model).select("scores", (F.col("label") == c).cast("double").alias("right"))
        curve = IsotonicRegression(featuresCol="scores", featureIndex=c, labelCol="right").fit(rows)
        curve.write().overwrite().save(_curve(folder, model, c))

    with ThreadPoolExecutor(PARALLEL) as pool:
        list(pool.map(fit, [(model, c) for model in models for c in range(NUM_CLASSES)]))
    return models


def calibrate(scores: DataFrame, folder: str, models: list[str]) -> DataFrame:
    """Add ``probability`` to rows of ``models`` (model, raw_scores and any others) by their saved curves.

    The classes' values are divided by their sum; if that is 0, all are equally
    likely. Rows of other models are left out.
    """
    parts = [scores.limit(0).withColumn("probability", F.lit(None).cast("array<double>"))]
    for model in models:
        rows = scores.where(F.col("model") == model).withColumn("_scores", array_to_vector("raw_scores"))
        for c in range(NUM_CLASSES):
            curve = IsotonicRegressionModel.load(_curve(folder, model, c))
            rows = curve.setFeaturesCol("_scores").setPredictionCol(f"_p{c}").transform(rows)
        values = [F.col(f"_p{c}") for c in range(NUM_CLASSES)]
        total = sum(values[1:], values[0])
        share = F.array(*[F.when(total > 0, v / total).otherwise(1 / NUM_CLASSES) for v in values])
        parts.append(rows.select(*scores.columns, share.alias("probability")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
