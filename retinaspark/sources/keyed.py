"""Keyed tables with upserts that rewrite only the partitions they touch."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists

BUCKET = "bucket"


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (rows tied on it must be copies)."""
    rest = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]))


def upsert_latest(spark: SparkSession, target: str, incoming: DataFrame, keys: Sequence[str], order: str,
                  buckets: int = 64) -> None:
    """Merge ``incoming`` into the keyed table at ``target``; per key the greatest ``order`` wins.

    The table is partitioned by a hash bucket of the key. Only the buckets
    that incoming rows touch are read back, merged and replaced (dynamic
    partition overwrite), so an upsert costs in proportion to what arrives.
    When old partitions are read back, the merged rows are checkpointed before
    those partitions are replaced.
    Applying the same rows again changes nothing, so a replayed micro-batch
    is harmless. The touched bucket numbers (at most ``buckets``) are the only
    rows brought to the driver.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    cols = [c for c in incoming.columns if c != BUCKET]
    new = incoming.select(*cols).withColumn(BUCKET, bucket)
    merged, dynamic, reread = new, True, False
    if path_exists(spark, target):
        reread = True
        old = spark.read.parquet(target)
        if BUCKET not in old.columns:
            # a table written without buckets is merged whole and rewritten once
            merged, dynamic = old.select(*cols).withColumn(BUCKET, bucket).unionByName(new), False
        else:
            touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
            merged = old.where(F.col(BUCKET).isin(touched)).select(*cols, BUCKET).unionByName(new)
    result = latest_per_key(merged.drop(BUCKET), keys, order).withColumn(BUCKET, bucket)
    if reread:
        # the partitions being replaced are also being read: materialise first
        result = result.checkpoint(eager=True)
    w = result.write.mode("overwrite")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.partitionBy(BUCKET).parquet(target)


def read_keyed(spark: SparkSession, target: str, schema: str | None = None) -> DataFrame:
    """The rows of a keyed table (one per key), without the bucket column."""
    if not path_exists(spark, target):
        if schema is None:
            raise FileNotFoundError(target)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(target).drop(BUCKET)
