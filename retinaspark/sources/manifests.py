"""Label manifests: two-column CSVs (file name, grade) with a header line.

A manifest table has one row per CSV line: ``seq`` (file order), ``manifest``
(path of the CSV), ``file_name`` and ``level`` as typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import (is_header_line, is_valid_line, line_key, parse_level,
                                trim_space)
from ..functions.paths import parent_folder, plain_path
from ..operators.ranking import rank_rows


def read_manifest_csv(spark: SparkSession, path: str, header: bool = True, glob: str | None = None) -> DataFrame:
    """Read label CSVs by column position into a manifest table.

    Columns are taken by position whatever the header says. ``seq`` follows
    file order: file path, then byte offset of the split, then the row's place
    within the split, so it is stable however the files are split. ``glob``
    takes the files of that name anywhere below ``path``.
    """
    reader = spark.read.schema("file_name string, level string")
    if glob:
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", glob)
    raw = (reader
           .option("header", header).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path)
           .select("file_name", "level",
                   plain_path(F.col("_metadata.file_path")).alias("manifest"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_mid")))
    ordered = rank_rows(raw, [], ["manifest", "_block", "_mid"], "seq")
    return ordered.select((F.col("seq") - 1).alias("seq"), "manifest", "file_name", "level")


def manifest_lines(manifest: DataFrame) -> DataFrame:
    """Every line typed: seq, manifest, folder, key, label, valid.

    ``key`` is the trimmed file name up to its first '.', ``label`` the
    leniently parsed grade (null when unreadable), ``valid`` a named line with
    a grade in 0-4.
    """
    label = parse_level(F.col("level"))
    return manifest.select(
        "seq", "manifest",
        parent_folder(F.col("manifest")).alias("folder"),
        "file_name", "level",
        line_key(F.col("file_name")).alias("key"),
        label.alias("label"),
        is_valid_line(F.col("file_name"), label).alias("valid"),
    )


def read_labels(manifest: DataFrame) -> DataFrame:
    """Manifest lines as typed rows: seq, manifest, image_id, label.

    Header lines repeated mid-file stay (their label is null); no range check.
    """
    m = manifest_lines(manifest)
    return m.select("seq", "manifest", F.col("key").alias("image_id"), "label")


def parse_labels(manifest: DataFrame, strict: bool = True) -> DataFrame:
    """Name the two manifest columns and make the grade an integer.

    ``strict`` fails the job on the first named line whose grade does not
    read as an integer (header lines excepted); otherwise such grades are null.
    """
    m = manifest_lines(manifest)
    label = F.col("label")
    if strict:
        bad = (F.col("label").isNull() & F.col("file_name").isNotNull()
               & ~F.coalesce(is_header_line(F.col("file_name"), F.col("level")), F.lit(False)))
        label = F.when(bad, F.raise_error(F.concat(F.lit("unreadable grade in "), F.col("manifest"),
                                                   F.lit(" line "), F.col("seq").cast("string"))))\
            .otherwise(F.col("label"))
    return m.select("seq", "manifest", F.col("key").alias("image_id"), label.alias("label"))


def valid_lines(manifest: DataFrame) -> DataFrame:
    """Usable lines only: seq, manifest, folder, image_id (the key), label."""
    return (manifest_lines(manifest).where("valid")
            .select("seq", "manifest", "folder", F.col("key").alias("image_id"), "label"))


def first_labels(manifest: DataFrame) -> DataFrame:
    """The label of each (manifest, key): its lowest-seq usable line.

    One aggregation with partial (map-side) combining; repeated keys collapse
    before the shuffle.
    """
    v = valid_lines(manifest)
    return (v.groupBy("manifest", "folder", "image_id")
            .agg(F.min_by("label", "seq").alias("label"), F.min("seq").alias("seq")))


def header_lines(manifest: DataFrame) -> DataFrame:
    """Lines that repeat the CSV header."""
    return manifest.where(is_header_line(F.col("file_name"), F.col("level")))


def named_lines(manifest: DataFrame) -> DataFrame:
    """Lines with a non-blank file name that are not header lines."""
    return (manifest
            .where(F.col("file_name").isNotNull() & (trim_space(F.col("file_name")) != ""))
            .where(~F.coalesce(is_header_line(F.col("file_name"), F.col("level"), any_case=False), F.lit(False))))
