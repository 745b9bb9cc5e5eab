"""Jobs that bring an older image archive and the collection together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import class_folder, file_key
from ..operators.pictures import archive_status, picture, renamed_copies
from ..session import job_dir, read_table
from ..sources.images import is_valid
from ..sources.late import fetch_late
from ..sources.manifests import valid_lines
from ..sources.writers import write_table
from .sql_common import LINES_CTE, with_ctes

SOURCES = ("fundus_images", "archive_images")

#: Files of collection and archive together, with id and class folder.
FILES_CTE = r"""
files AS (
  SELECT source, path, image.height AS height, image.width AS width, image.nChannels AS nChannels, image.data AS data,
         split_part(regexp_replace(path, '^.*/', ''), '.', 1) AS image_id,
         regexp_extract(path, '([^/]+/[^/]+)/[^/]*$', 1) AS class_folder
  FROM (SELECT 'fundus_images' AS source, path, image FROM fundus_images
        UNION ALL SELECT 'archive_images', path, image FROM archive_images))"""


def merge_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the archive's new, readable pictures to the collection; the status of every archive file.

    Writes the merged collection and a list of the files not taken. Merging
    the same archive again adds nothing.
    """
    collection, archive = (read_table(spark, data_dir, name) for name in SOURCES)
    status = archive_status(collection, archive, read_table(spark, data_dir, "folder_labels")).checkpoint()
    base = job_dir(spark, "merge_archive", data_dir)
    write_table(collection.select("path", "image"), f"{base}/collection", mode="overwrite")
    for part in fetch_late(archive, status.where("status = 'new'").select("path").distinct()):
        write_table(part.select("path", "image"), f"{base}/collection", mode="append")
    write_table(status.where("status <> 'new'"), f"{base}/not_taken", mode="overwrite")
    return status


MERGE_ARCHIVE_SQL = with_ctes(FILES_CTE) + r"""
SELECT a.path, a.image_id, f.label,
       CASE WHEN a.height <= 0 OR octet_length(a.data) <> a.height::HUGEINT * a.width * a.nChannels THEN 'invalid'
            WHEN EXISTS (SELECT 1 FROM files c WHERE c.source = 'fundus_images' AND c.height = a.height
                         AND c.width = a.width AND c.nChannels = a.nChannels AND c.data = a.data) THEN 'held'
            WHEN EXISTS (SELECT 1 FROM files c WHERE c.source = 'archive_images' AND c.path < a.path AND c.height = a.height
                         AND c.width = a.width AND c.nChannels = a.nChannels AND c.data = a.data) THEN 'repeat'
            ELSE 'new' END AS status
FROM files a LEFT JOIN folder_labels f ON a.class_folder = f.folder WHERE a.source = 'archive_images'
"""


def duplicate_image_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of collection and archive whose picture also lies under another image id."""
    files = [read_table(spark, data_dir, name).where(is_valid()).select(
        F.lit(name).alias("source"), "path", file_key(F.col("path")).alias("image_id"), picture().alias("picture"))
        for name in SOURCES]
    found = renamed_copies(files[0].unionByName(files[1]).checkpoint())
    return found.select("source", "path", "image_id", "first_path", "files", "ids")


DUPLICATE_IMAGE_REPORT_SQL = with_ctes(FILES_CTE) + r"""
, g AS (SELECT height, width, nChannels, data, MIN(path) AS first_path, COUNT(*) AS files,
               COUNT(DISTINCT image_id) AS ids
        FROM files WHERE height > 0 GROUP BY height, width, nChannels, data)
SELECT source, path, image_id, first_path, g.files, ids
FROM files JOIN g USING (height, width, nChannels, data) WHERE ids > 1
"""


def folder_grade_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether class folder and manifest grade agree, for every image that has both.

    The grade is that of the first usable line naming the image in any
    manifest. Two-class folders agree when they tell grade 0 from the rest.
    """
    folders = read_table(spark, data_dir, "folder_labels").select("folder", F.col("label").alias("folder_label"))
    files = [read_table(spark, data_dir, name).where(is_valid()).select(
        F.lit(name).alias("source"), "path", file_key(F.col("path")).alias("image_id"),
        class_folder(F.col("path")).alias("folder")) for name in SOURCES]
    grades = (valid_lines(read_table(spark, data_dir, "grade_manifest"))
              .groupBy("image_id").agg(F.min_by("label", "seq").alias("grade")))
    two_class = F.col("folder").endswith("negative") | F.col("folder").endswith("positive")
    expected = F.when(two_class, F.least("grade", F.lit(1))).otherwise(F.col("grade"))
    return files[0].unionByName(files[1]).join(folders, "folder").join(grades, "image_id").select(
        "source", "path", "image_id", "folder_label", "grade", (F.col("folder_label") == expected).alias("agrees"))


FOLDER_GRADE_AGREEMENT_SQL = with_ctes(LINES_CTE, FILES_CTE) + r"""
, grades AS (SELECT key, arg_min(label, seq) AS grade FROM valid GROUP BY key)
SELECT source, path, image_id, f.label AS folder_label, grade,
       CASE WHEN f.folder LIKE '%negative' OR f.folder LIKE '%positive' THEN f.label = (grade > 0)::INTEGER
            ELSE f.label = grade END AS agrees
FROM files JOIN folder_labels f ON class_folder = f.folder JOIN grades ON key = image_id WHERE height > 0
"""
