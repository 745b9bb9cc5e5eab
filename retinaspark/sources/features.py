"""Stored feature vectors from frozen featurizers, as repeated runs wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .keyed import read_keyed, upsert_latest

FEATURE_WIDTH = 32
DEFAULT_FEATURIZER = "pooled_cnn_v1"


def latest_features(rows: DataFrame) -> DataFrame:
    """One row per (image_id, featurizer): the one with the greatest computed_at.

    Rows equal in (image_id, featurizer, computed_at) are copies, so which one
    wins a tie does not matter. ``max_by`` combines map-side, so a hot image id
    costs no more shuffle than any other. Vectors are kept as stored.
    """
    return (rows.groupBy("image_id", "featurizer")
            .agg(F.max_by(F.struct("features", "computed_at"), "computed_at").alias("r"))
            .select("image_id", "featurizer", F.col("r.features").alias("features"),
                    F.col("r.computed_at").alias("computed_at")))


def usable_vector(features: str = "features", width: int = FEATURE_WIDTH):
    """A vector that is present, ``width`` long and free of NaN."""
    c = F.col(features)
    return (c.isNotNull() & (F.size(c) == width)
            & ~F.exists(c, lambda x: F.isnan(x) | x.isNull()))


def current_vectors(rows: DataFrame, featurizer: str = DEFAULT_FEATURIZER,
                    width: int = FEATURE_WIDTH) -> DataFrame:
    """Latest usable vector per image id for one featurizer: image_id, features.

    The latest row decides: an image whose latest vector is null, short or
    holds NaN is dropped rather than falling back to an older run.
    """
    latest = latest_features(rows.where(F.col("featurizer") == featurizer))
    return latest.where(usable_vector("features", width)).select("image_id", "features")


def merge_latest(spark: SparkSession, target: str, incoming: DataFrame, buckets: int = 64) -> DataFrame:
    """Upsert feature rows into the keyed table at ``target``, the latest run winning.

    Keyed by (image_id, featurizer); only the hash buckets the incoming rows
    touch are read and replaced (see ``keyed.upsert_latest``). Merging the
    same rows again, in any order or in batches, changes nothing.
    """
    cols = ["image_id", "featurizer", "features", "computed_at"]
    upsert_latest(spark, target, incoming.select(*cols), ["image_id", "featurizer"], "computed_at", buckets)
    return read_keyed(spark, target).select(*cols)
