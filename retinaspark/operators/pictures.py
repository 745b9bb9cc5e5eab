"""Finding the same picture under other names: in one collection, or between a collection and its archive.

Two files hold the same picture when height, width, channels and pixel bytes
are equal; paths, ids and folders don't matter. Pixels are hashed where they
are read, and only the hashes are shuffled. One picture may have any number of
files: groups are reduced before they are joined back to their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.paths import class_folder, file_key
from ..sources.images import has_consistent_size, is_valid


def picture(image: str = "image") -> Column:
    """What two files with the same picture have in common."""
    shape = [F.col(f"{image}.{field}") for field in ("height", "width", "nChannels")]
    return F.struct(*shape, F.sha2(f"{image}.data", 256).alias("digest"))


def renamed_copies(files: DataFrame) -> DataFrame:
    """Files whose picture also lies under another image id.

    ``files`` has image_id, path and picture. Adds ``first_path`` (the smallest
    path with the picture), ``files`` and ``ids`` (how many there are of each).
    """
    groups = files.groupBy("picture").agg(
        F.min("path").alias("first_path"), F.count(F.lit(1)).alias("files"), F.count_distinct("image_id").alias("ids"))
    return files.join(groups.where("ids > 1"), "picture").drop("picture")


def archive_status(collection: DataFrame, archive: DataFrame, folder_labels: DataFrame) -> DataFrame:
    """What merging each archive file would do: path, image_id, label, status.

    ``status`` is 'invalid' (unreadable, or pixels that don't fit the size),
    'held' (the collection has the picture), 'repeat' (an archive file with a
    smaller path has it) or 'new'. ``label`` is that of the class folder, if any.
    """
    valid = F.coalesce(is_valid() & has_consistent_size(), F.lit(False))
    files = archive.select("path", class_folder(F.col("path")).alias("folder"),
                           F.when(valid, picture()).alias("picture"))
    files = files.checkpoint()  # the pixels are read once, the short rows twice
    held = collection.where(is_valid()).select(picture().alias("picture"), F.lit(None).cast("string").alias("path"))
    seen = (files.where("picture is not null").select("picture", "path").unionByName(held)
            .groupBy("picture").agg(F.min("path").alias("first_path"), F.bool_or(F.isnull("path")).alias("held")))
    status = (F.when(F.isnull("picture"), "invalid").when(F.col("held"), "held")
              .when(F.col("path") > F.col("first_path"), "repeat").otherwise("new"))
    labels = folder_labels.select("folder", F.col("label").cast("int").alias("label"))
    return (files.join(seen, "picture", "left").join(labels, "folder", "left")
            .select("path", file_key(F.col("path")).alias("image_id"), "label", status.alias("status")))
