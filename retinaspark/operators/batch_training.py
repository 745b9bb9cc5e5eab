"""Training a softmax classifier on small shuffled batches, with every gradient added up across tasks.

Each epoch deals the rows anew. A step follows the summed gradient of several
whole batches, so an epoch has a fixed number of steps however many batches
there are, and the weights (a few thousand numbers) are all that the driver holds.
Pixels, weights and errors enter the sums as whole numbers that doubles hold exactly, so the
order of adding changes nothing: equal seeds give equal weights on any cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import NUM_CLASSES
from ..session import path_exists, ship_package
from .sampling import epoch_batches

#: Weights are rounded to multiples of 1 / WEIGHT_UNIT and errors to multiples of 1 / ERROR_UNIT.
WEIGHT_UNIT, ERROR_UNIT = 2**24, 2**20


def _inputs(pixels: pa.Array) -> np.ndarray:
    """Grey bytes as whole numbers from -255 to 255, and a constant 255 at the end."""
    grey = np.array([np.frombuffer(p.as_buffer(), np.uint8) for p in pixels], np.float64)
    return np.hstack([2 * grey - 255, np.full((len(grey), 1), 255.0)])


def _probabilities(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scores = inputs @ np.rint(weights * WEIGHT_UNIT) / (510 * WEIGHT_UNIT)
    shares = np.exp(scores - scores.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def class_probabilities(pixels: Column | str, weights: np.ndarray) -> Column:
    """Probability of every class for a column of grey bytes, as array<double>."""
    def score(batch: pa.Array) -> pa.Array:
        if not len(batch):
            return pa.array([], pa.list_(pa.float64()))
        return pa.array(list(_probabilities(_inputs(batch), weights)), pa.list_(pa.float64()))

    ship_package()
    return F.arrow_udf(score, "array<double>")(pixels)


def _gradient(rows: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Mean gradient of the cross-entropy over ``rows`` (pixels, label)."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(weights.shape, np.int64), 0
        for batch in batches:
            if batch.num_rows:
                inputs = _inputs(batch.column("pixels"))
                error = _probabilities(inputs, weights)
                error[np.arange(len(error)), batch.column("label").to_numpy()] -= 1
                total += (inputs.T @ np.rint(error * ERROR_UNIT)).astype(np.int64)
                n += len(error)
        values = np.append(total.ravel(), n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

    sums = np.zeros(weights.size + 1)
    found = rows.select("pixels", "label").mapInArrow(add_up, "at long, value long").groupBy("at").agg(F.sum("value").alias("value"))
    for r in found.collect():  # one row per weight
        sums[r["at"]] = r["value"]
    return sums[:-1].reshape(weights.shape) / (510 * ERROR_UNIT * max(1, sums[-1]))


def load_epoch(spark: SparkSession, folder: str, epoch: int) -> np.ndarray | None:
    """What was saved after ``epoch``: weights and both running means of the gradient; None if nothing whole was."""
    path = f"{folder}/epoch-{epoch}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    saved = spark.read.parquet(path).first()
    return np.array(saved["values"]).reshape(3, -1, NUM_CLASSES)


def _deal(rows: DataFrame, folder: str, epochs: int, batch_size: int, steps: int) -> DataFrame:
    """Rows stored by epoch and step, each step with whole batches, so that a step reads its own rows alone."""
    spark, path = rows.sparkSession, f"{folder}/dealt"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        dealt = epoch_batches(rows, batch_size, epochs)
        batches = dealt.agg(F.max("batch")).first()[0]
        step = F.floor(F.col("batch") * steps / F.lit((batches or 0) + 1)).cast("int")
        (dealt.select("epoch", step.alias("step"), "batch", "path", "label", "pixels")
         .repartitionByRange("epoch", "step", "batch", "path").write.mode("overwrite").partitionBy("epoch", "step").parquet(path))
    schema = "batch long, path string, label int, pixels binary, epoch int, step int"
    return spark.read.schema(schema).parquet(path)


def fit_in_batches(rows: DataFrame, folder: str, width: int, epochs: int = 3, batch_size: int = 8,
                   steps: int = 12, rate: float = 0.02) -> list[np.ndarray]:
    """Train on ``rows`` (path, image_id, label, pixels: ``width`` grey bytes) and return the weights after each epoch.

    Every epoch shuffles the rows anew and deals them into whole batches, each of which counts
    once; the rest sits out. ``steps`` is how many steps an epoch has at most. Steps
    follow the gradient's running mean, scaled by its running size (Adam).

    State is saved in ``folder`` after each epoch. Called again with the same folder and
    rows, training goes on after the last epoch saved whole, with the same result.
    Without a whole batch the weights stay zero.
    """
    spark = rows.sparkSession
    ship_package(spark)
    dealt = _deal(rows, folder, epochs, batch_size, steps)
    held = dealt.select("epoch", "step").distinct().collect()  # at most epochs * steps rows
    state, after = np.zeros((3, width + 1, NUM_CLASSES)), []
    done = 0
    for epoch in range(epochs):
        todo = sorted(r["step"] for r in held if r["epoch"] == epoch)
        saved = load_epoch(spark, folder, epoch)
        if saved is None:
            weights, mean, size = state
            for n, step in enumerate(todo, done + 1):
                slope = _gradient(dealt.where((F.col("epoch") == epoch) & (F.col("step") == step)), weights)
                mean, size = 0.9 * mean + 0.1 * slope, 0.99 * size + 0.01 * slope**2
                weights = weights - rate * (mean / (1 - 0.9**n)) / (np.sqrt(size / (1 - 0.99**n)) + 1e-8)
            saved = np.stack([weights, mean, size])
            one = spark.createDataFrame([(saved.ravel().tolist(),)], "values array<double>")
            one.coalesce(1).write.mode("overwrite").parquet(f"{folder}/epoch-{epoch}")
        state = saved
        done += len(todo)
        after.append(state[0])
    return after
