"""Network jobs: pretrained embeddings and the curate-then-train workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import class_folder, parent_folder
from ..operators import models as M
from ..operators.featurizers import NetworkFeatures, deep_features as embed
from ..operators.images import augment_copies, pixel_vector, recipe, small_batches
from ..operators.labelling import union_all
from ..operators.metrics import accuracy_table
from ..operators.sampling import holdout_split, next_class_batch
from ..session import job_dir, read_table
from ..sources.images import valid_images
from ..sources.late import fetch_late
from ..sources.writers import write_table
from .training import fit_mlp_report


def _required(network: str | None) -> str:
    if not network:
        raise ValueError("this job needs a pretrained image network: pass the path of an ONNX file as 'network'")
    return network


def deep_features(spark: SparkSession, data_dir: str, network: str | None = None) -> DataFrame:
    """Embed every decodable image with the frozen pretrained ``network`` (an ONNX file): path, features."""
    _required(network)
    spark = small_batches(spark, 256)
    imgs = read_table(spark, data_dir, "fundus_images").where(F.col("image.height") > 0)
    return imgs.select("path", embed(F.col("image"), network).alias("features"))


def train_on_network_features(spark: SparkSession, data_dir: str, network: str | None = None) -> DataFrame:
    """Fit a frozen network and logistic regression as one unit on two-class training folders; score the test folders.

    The saved unit takes images. It is loaded again for scoring, and its test
    accuracy is written beside it.
    """
    _required(network)
    spark = small_batches(spark, 256)
    images = read_table(spark, data_dir, "fundus_images").where(F.col("image.height") > 0).select(
        "path", "image", class_folder(F.col("path")).alias("folder"))
    images = images.withColumn("label", F.col("folder").endswith("positive").cast("int"))
    unit = M.fit_pipeline(images.where(F.col("folder").isin("training/negative", "training/positive")),
                          NetworkFeatures(network=network), M.logistic(max_iter=20))
    base = job_dir(spark, "train_on_network_features", data_dir)
    M.save_model(unit, f"{base}/unit")
    test = images.where(F.col("folder").isin("test/negative", "test/positive"))
    scored = M.load_model(f"{base}/unit").transform(test).select("path", "label", "prediction").checkpoint()
    report = accuracy_table(scored.withColumn("model", F.lit("network_logreg")), ["model"])
    write_table(report, f"{base}/test_accuracy", mode="overwrite")
    return scored


def curate_and_train_network(spark: SparkSession, data_dir: str, copies: int = 2, size: int = 16) -> DataFrame:
    """Resume extraction, label and hold out the chosen images, augment training images, train, evaluate.

    Only chosen images are read and reduced to size x size, and augmentation warps them per copy with
    parameters drawn from seeded hashes. Held-out images are never augmented.
    """
    spark = small_batches(spark, 2048)
    man = read_table(spark, data_dir, "grade_manifest")
    batch = next_class_batch(man, read_table(spark, data_dir, "extract_cursor"),
                             read_table(spark, data_dir, "class_quotas"))
    chosen = (batch.select(parent_folder(F.col("manifest")).alias("folder"), "image_id", "seq", "label")
              .groupBy("folder", "image_id").agg(F.min(F.struct("seq", "label")).alias("f"))
              .select("folder", "image_id", F.col("f.label").alias("label")))
    imgs = read_table(spark, data_dir, "fundus_images")
    keys = valid_images(imgs).select("path", "folder", "image_id").join(chosen, ["folder", "image_id"])
    found = union_all(*fetch_late(imgs, keys.select("path", "image_id", "label").distinct())).where("image.height > 0")
    labelled = found.select("path", "image_id", "label", recipe(F.col("image"), size, ()).alias("small"))
    split = holdout_split(labelled, 0.2, seed=4).checkpoint(eager=True)
    train = split.where(F.col("split") == "train")
    copies_df = augment_copies(train, copies, key="image_id", image="small")
    rows = (split.select("path", "image_id", "label", "split", "small")
            .unionByName(copies_df.select("path", "image_id", "label", "split", "small"))
            .select("path", "image_id", "label", "split", pixel_vector(F.col("small"), size).alias("pixels")))
    return fit_mlp_report(rows, "mlp_augmented")
