"""Feature tables: the current stored vectors, and the labelled feature rows fitting and scoring read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.labelling import attach_labels, manifest_labelled
from ..session import input_state, job_dir, path_exists, read_table
from ..sources.features import current_vectors, merge_latest
from .sql_common import IMAGES_CTE, LABELLED_CTE, LINES_CTE, with_ctes


#: Tables that the labelled feature table is made from.
FEATURE_INPUT = ("fundus_images", "grade_manifest", "image_features")


def labelled_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest-labelled images with their latest usable pooled_cnn_v1 vector: path, image_id, label, features."""
    labelled = manifest_labelled(read_table(spark, data_dir, "fundus_images"),
                                 read_table(spark, data_dir, "grade_manifest"))
    vecs = current_vectors(read_table(spark, data_dir, "image_features"))
    return labelled.join(vecs, "image_id").select("path", "image_id", "label", "features")


def joined_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images inner-joined to every usable line across manifests, with vectors: path, seq, image_id, label, features."""
    rows = attach_labels(read_table(spark, data_dir, "fundus_images"),
                         read_table(spark, data_dir, "grade_manifest"))
    vecs = current_vectors(read_table(spark, data_dir, "image_features"))
    return rows.join(vecs, "image_id").select("path", "seq", "image_id", "label", "features")


def feature_table(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """The labelled feature table, stored for every fit and scoring pass until its input changes."""
    state = input_state(spark, data_dir, *FEATURE_INPUT)
    target = f"{job_dir(spark, 'features', data_dir)}/labelled-{state}"
    if refresh or not path_exists(spark, f"{target}/_SUCCESS"):
        labelled_feature_rows(spark, data_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled feature table (no pixels) and return it as stored."""
    return feature_table(spark, data_dir, refresh=True)


MATERIALIZE_FEATURES_SQL = with_ctes(LINES_CTE, IMAGES_CTE, LABELLED_CTE) + r"""
, lat AS (SELECT image_id, arg_max_null(features, computed_at) AS features FROM image_features
          WHERE featurizer = 'pooled_cnn_v1' GROUP BY image_id),
ok AS (SELECT * FROM lat WHERE features IS NOT NULL AND len(features) = 32
         AND NOT list_bool_or(list_transform(features, lambda x: isnan(x) OR x IS NULL)))
SELECT l.path, l.image_id, l.label, ok.features FROM labelled l JOIN ok ON l.image_id = ok.image_id
"""


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored feature runs into a current table, one vector per image and featurizer."""
    target = f"{job_dir(spark, 'latest_features', data_dir)}/current"
    return merge_latest(spark, target, read_table(spark, data_dir, "image_features"))


LATEST_FEATURES_SQL = r"""
SELECT image_id, featurizer, arg_max_null(features, computed_at) AS features, MAX(computed_at) AS computed_at
FROM image_features GROUP BY image_id, featurizer
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per featurizer, UTC day of computed_at and vector width: rows, and mean and population spread
    of every vector position, to catch a featurizer that changed between runs.

    Repeated rows count once; null vectors and vectors holding NaN are left
    out. Positions are aggregated map-side, so only (featurizer, day, width,
    position) partial sums cross the network.
    """
    from ..sources.scores import event_day

    rows = (read_table(spark, data_dir, "image_features")
            .select("image_id", "featurizer", "computed_at", "features").distinct()
            .where(F.col("features").isNotNull() & ~F.exists("features", lambda x: F.isnan(x) | x.isNull()))
            .select("featurizer", event_day("computed_at").alias("day"),
                    F.size("features").alias("width"), F.posexplode("features").alias("pos", "x")))
    per_pos = rows.groupBy("featurizer", "day", "width", "pos").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))
    return (per_pos.groupBy("featurizer", "day", "width")
            .agg(F.max("n").alias("n"),
                 F.array_sort(F.collect_list(F.struct("pos", "mean", "std"))).alias("p"))
            .select("featurizer", "day", F.col("width").cast("int").alias("width"), "n",
                    F.transform("p", lambda s: s["mean"]).alias("mean"),
                    F.transform("p", lambda s: s["std"]).alias("std")))


FEATURE_DRIFT_SQL = r"""
WITH r AS (SELECT DISTINCT image_id, featurizer, computed_at, features FROM image_features
           WHERE features IS NOT NULL
             AND NOT list_bool_or(list_transform(features, lambda x: isnan(x) OR x IS NULL))),
e AS (SELECT featurizer, CAST(computed_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(len(features) AS INTEGER) AS width,
             generate_subscripts(features, 1) AS pos, unnest(features) AS x FROM r),
p AS (SELECT featurizer, day, width, pos, COUNT(*) AS n, AVG(x) AS mean, STDDEV_POP(x) AS std
      FROM e GROUP BY ALL)
SELECT featurizer, day, width, MAX(n) AS n, list(mean ORDER BY pos) AS mean, list(std ORDER BY pos) AS std
FROM p GROUP BY featurizer, day, width
"""
