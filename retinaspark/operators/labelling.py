"""Joining images to labels: by manifest, by class folder, by position.

Images are joined on keys only ((folder, id) or id); pixels are never part of
a label join. Manifest-side tables are reduced (first line per key, distinct
keys) before they meet the image side, so repeated manifest lines do not
multiply shuffle volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import base_name, class_folder, file_key, parent_folder
from ..sources.images import image_keys, is_valid, valid_images
from ..sources.late import fetch_late
from ..sources.manifests import first_labels, manifest_lines, named_lines, valid_lines
from .ranking import rank_rows


def with_label(images: DataFrame, folder: str, value: int) -> DataFrame:
    """Every decodable image of one class folder (e.g. 'training/positive') with a constant label."""
    return (images.where(is_valid() & (class_folder(F.col("path")) == folder))
            .select("path", F.lit(value).cast("int").alias("label")))


def filter_label(manifest: DataFrame, label: int) -> DataFrame:
    """Named manifest lines whose grade reads as the integer ``label`` ('03' matches 3)."""
    m = manifest_lines(manifest)
    return (m.where(F.col("file_name").isNotNull() & (F.col("label") == label))
            .select("seq", "manifest", F.col("key").alias("image_id")))


def exclude_files(images: DataFrame, manifest: DataFrame) -> DataFrame:
    """Drop listed files whose base name is a manifest's base name; keep the rest."""
    names = manifest.select(base_name(F.col("manifest")).alias("_name")).distinct()
    return (images.select("path").join(names, base_name(F.col("path")) == F.col("_name"), "left_anti"))


def manifest_labelled(images: DataFrame, manifest: DataFrame, keep_pixels: bool = False) -> DataFrame:
    """Decodable images in a manifest's folder, labelled by that manifest's first usable line naming them.

    Columns: path, image_id, label, seq (and ``image`` with ``keep_pixels``).
    Images outside manifest folders, and images no usable line names, give no row.
    """
    imgs = valid_images(images)
    if not keep_pixels:
        imgs = imgs.drop("image")
    labels = first_labels(manifest).select("folder", "image_id", "label", "seq")
    return imgs.join(labels, ["folder", "image_id"]).drop("folder")


def labelled_pixels(images: DataFrame, manifest: DataFrame) -> DataFrame:
    """The stored table ``images``, only rows that ``manifest_labelled`` keeps, with image_id and label.

    Labels are settled on keys; the pixels of chosen images are then read without a shuffle.
    """
    chosen = manifest_labelled(images, manifest).select("path", "image_id", "label").distinct()
    return union_all(*fetch_late(images, chosen)).where(is_valid())


def attach_labels(images: DataFrame, manifest: DataFrame) -> DataFrame:
    """Inner join of decodable images to usable lines on id = key, across all manifests.

    A key on k lines gives k rows per image; unmatched images and lines vanish.
    """
    imgs = images.where(is_valid()).select("path", file_key(F.col("path")).alias("image_id"))
    lines = valid_lines(manifest).select("seq", "image_id", "label")
    return imgs.join(lines, "image_id").select("path", "seq", "image_id", "label")


def lookup_labels(images: DataFrame, manifest: DataFrame, on_missing: str = "null") -> DataFrame:
    """Each decodable image in a folder holding a manifest, with its first line's label and seq.

    ``on_missing='null'`` leaves label and seq null for unnamed images;
    ``'error'`` fails the job on the first such image.
    """
    folders = manifest.select(parent_folder(F.col("manifest")).alias("folder")).distinct()
    imgs = valid_images(images).drop("image").join(folders, "folder", "left_semi")
    labels = first_labels(manifest).select("folder", "image_id", "label", "seq")
    out = imgs.join(labels, ["folder", "image_id"], "left").select("path", "image_id", "label", "seq")
    if on_missing == "error":
        out = out.withColumn("label", F.when(F.col("seq").isNull(), F.raise_error(
            F.concat(F.lit("no manifest line names image "), F.col("path")))).otherwise(F.col("label")))
    return out


def select_images(images: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files (valid or not) in a manifest's folder that some named line of it names."""
    keys = (manifest_lines(manifest).where(F.col("file_name").isNotNull())
            .select("manifest", "folder", F.col("key").alias("image_id")).distinct())
    files = images.select("path", parent_folder(F.col("path")).alias("folder"),
                          file_key(F.col("path")).alias("image_id"))
    return files.join(keys, ["folder", "image_id"]).select("manifest", "path", "image_id")


def missing_files(manifest: DataFrame, images: DataFrame) -> DataFrame:
    """Keys a manifest names with no file of that key in its folder.

    Columns: manifest, image_id, lines (lines naming it), first_seq.
    """
    named = manifest_lines(named_lines(manifest))
    keys = (named.groupBy("manifest", "folder", F.col("key").alias("image_id"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min("seq").alias("first_seq")))
    return (keys.join(image_keys(images), ["folder", "image_id"], "left_anti")
            .select("manifest", "image_id", "lines", "first_seq"))


def zip_labels(images: DataFrame, manifest: DataFrame) -> DataFrame:
    """Pair the n-th decodable image of a manifest's folder (by path) with its n-th usable line (by seq).

    Positions start at 1; the longer list's extra entries are dropped.
    Numbering is distributed (see ``rank_rows``), so one large folder is not
    numbered by a single task.
    """
    manifests = manifest.select("manifest", parent_folder(F.col("manifest")).alias("folder")).distinct()
    imgs = (valid_images(images).select("path", "folder").join(manifests, "folder"))
    imgs = rank_rows(imgs, ["manifest"], ["path"], "position").select("manifest", "position", "path")
    lines = rank_rows(valid_lines(manifest).select("manifest", "seq", "label"),
                      ["manifest"], ["seq"], "position")
    return imgs.join(lines, ["manifest", "position"]).select("manifest", "position", "path", "seq", "label")


def union_all(*parts: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def manifest_line_images(images: DataFrame, manifest: DataFrame) -> DataFrame:
    """Decodable images joined to every usable line of the manifest in their folder naming them."""
    imgs = valid_images(images).drop("image")
    lines = valid_lines(manifest).select("folder", "image_id", "label")
    return imgs.join(lines, ["folder", "image_id"]).select("path", "image_id", "label")
