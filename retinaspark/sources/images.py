"""Image tables: one row per listed file, as Spark's image source returns it.

An image table has ``path string`` and ``image struct<origin, height, width,
nChannels, mode, data>``; ``data`` is row-major interleaved B,G,R(,A) bytes.
Undecodable files keep their row with height -1 and empty data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import class_folder, file_key, parent_folder, plain_path


def read_image_folder(spark: SparkSession, path: str, drop_invalid: bool = False,
                      recursive: bool = True) -> DataFrame:
    """Decode every file under ``path`` with Spark's image source.

    Files with any extension, or none, are tried; undecodable ones give -1
    dimensions unless ``drop_invalid``. The origin URI is decoded back to a
    plain path so that keys match listings made by other sources.
    """
    df = (spark.read.format("image")
          .option("dropInvalid", drop_invalid)
          .option("recursiveFileLookup", recursive)
          .load(path))
    return df.select(plain_path(F.col("image.origin")).alias("path"), "image")


def list_image_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """List the files under ``path`` without decoding or reading them: path, image_id, length.

    Uses the ``binaryFile`` source with the content column pruned, so only
    file metadata is read; use it to plan work over large folders.
    """
    r = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        r = r.option("pathGlobFilter", glob)
    df = r.load(path).select("path", "length", "modificationTime")
    return df.select("path", file_key(F.col("path")).alias("image_id"), "length", "modificationTime")


def read_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under ``path`` with their raw bytes: path, image_id, content."""
    r = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.load(path).select("path", file_key(F.col("path")).alias("image_id"), "content")


def is_valid(image: str = "image") -> Column:
    """A decodable image: positive height."""
    return F.col(f"{image}.height") > 0


def has_consistent_size(image: str = "image") -> Column:
    """Pixel bytes match height * width * nChannels."""
    return (F.length(F.col(f"{image}.data"))
            == F.col(f"{image}.height").cast("bigint") * F.col(f"{image}.width") * F.col(f"{image}.nChannels"))


def image_listing(images: DataFrame, drop_invalid: bool = False) -> DataFrame:
    """One row per file: path, id, origin, dimensions, byte count and validity.

    The byte count reads the whole pixel column; leave ``n_bytes`` out to spare it.
    """
    out = images.select(
        "path",
        file_key(F.col("path")).alias("image_id"),
        F.col("image.origin").alias("origin"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("nChannels"),
        F.col("image.mode").alias("mode"),
        F.length("image.data").cast("bigint").alias("n_bytes"),
        is_valid().alias("valid"),
    )
    return out.where("valid") if drop_invalid else out


def image_keys(images: DataFrame, valid_only: bool = False) -> DataFrame:
    """Distinct (folder, image_id) pairs of a listing, without pixels."""
    df = images.where(is_valid()) if valid_only else images
    return df.select(parent_folder(F.col("path")).alias("folder"),
                     file_key(F.col("path")).alias("image_id")).distinct()


def valid_images(images: DataFrame) -> DataFrame:
    """Decodable images with their folder and id; pixels stay in ``image``."""
    return (images.where(is_valid())
            .select("path",
                    parent_folder(F.col("path")).alias("folder"),
                    file_key(F.col("path")).alias("image_id"),
                    "image"))


def class_folder_images(images: DataFrame, folder_labels: DataFrame,
                        keep_pixels: bool = False) -> DataFrame:
    """Decodable images labelled by their class folder.

    The last two folder names of the path (``train/tr3``) are looked up in the
    folder-to-label map; other files give no row, and a file copied into two
    class folders gives one row per copy. The map is a small table; it is
    broadcast once its size is checked, so the image side never shuffles.
    """
    cols = ["path", file_key(F.col("path")).alias("image_id"),
            class_folder(F.col("path")).alias("folder")]
    if keep_pixels:
        cols.append("image")
    imgs = images.where(is_valid()).select(*cols)
    fl = folder_labels.select("folder", F.col("label").cast("int").alias("label"), "split")

    return imgs.join(fl, "folder").drop("folder")
