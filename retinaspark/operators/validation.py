"""Manifest validation: pass clean lines on, quarantine the rest with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import MAX_LEVEL, MIN_LEVEL, is_header_line, trim_space
from ..sources.images import image_keys
from ..sources.manifests import manifest_lines

STATUSES = ("no_name", "header", "bad_level", "repeat", "conflict", "no_image", "ok")


def validate_manifest(manifest: DataFrame, images: DataFrame) -> DataFrame:
    """Status of every manifest line; the first rule that applies wins.

    no_name (null or blank name), header (a repeated 'image,level' line),
    bad_level (unreadable or outside 0-4), repeat / conflict (an earlier line
    of the same manifest and key passed these checks, with the same / another
    label than the first such line), no_image (no file of that key in the
    manifest's folder), else ok. Columns: seq, manifest, image_id, label, status.
    """
    m = manifest_lines(manifest)
    pre = (F.when(F.col("file_name").isNull() | (trim_space(F.col("file_name")) == ""), "no_name")
           .when(is_header_line(F.col("file_name"), F.col("level")), "header")
           .when(F.col("label").isNull() | ~F.col("label").between(MIN_LEVEL, MAX_LEVEL), "bad_level"))
    m = m.withColumn("pre", pre)
    firsts = (m.where(F.col("pre").isNull())
              .groupBy("manifest", "key")
              .agg(F.min("seq").alias("first_seq"), F.min_by("label", "seq").alias("first_label")))
    files = image_keys(images).select("folder", F.col("image_id").alias("key"),
                                      F.lit(True).alias("has_file"))
    joined = (m.join(firsts, ["manifest", "key"], "left")
              .join(files, ["folder", "key"], "left"))
    status = (F.when(F.col("pre").isNotNull(), F.col("pre"))
              .when(F.col("first_seq") < F.col("seq"),
                    F.when(F.col("first_label") == F.col("label"), "repeat").otherwise("conflict"))
              .when(F.col("has_file").isNull(), "no_image")
              .otherwise("ok"))
    return joined.select("seq", "manifest", F.col("key").alias("image_id"), "label", status.alias("status"))
