"""Curation jobs: list and label images, check manifests, draw per-class subsets.

Jobs read the image listing (``fundus_images``), label manifests
(``grade_manifest``), the folder-to-label map (``folder_labels``), per-class
quotas (``class_quotas``) and extraction cursors (``extract_cursor``) from a
data folder. Pixel bytes are only read by jobs that need them; every label
join runs on keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import NUM_CLASSES
from ..functions.paths import class_folder, collection_of, file_key, file_stem, folder_prefix, parent_folder
from ..operators import labelling as L
from ..operators import sampling as S
from ..operators.validation import validate_manifest as validate_lines
from ..session import job_dir, read_table
from ..sources.images import (class_folder_images, has_consistent_size, image_keys, image_listing,
                              is_valid)
from ..sources.late import fetch_late
from ..sources.manifests import manifest_lines, read_labels as typed_lines, valid_lines
from ..sources.writers import copy_images, write_manifest, write_table
from .sql_common import IMAGES_CTE, LABELLED_CTE, LINES_CTE, seeded_hash_sql, with_ctes


def _images(spark, d):
    return read_table(spark, d, "fundus_images")


def _manifest(spark, d):
    return read_table(spark, d, "grade_manifest")


def _folders(spark, d):
    return read_table(spark, d, "folder_labels")


# ---------------------------------------------------------------- listing

def read_images(spark: SparkSession, data_dir: str, drop_invalid: bool = False) -> DataFrame:
    """One row per listed file with its id, dimensions, byte count and validity."""
    return image_listing(_images(spark, data_dir), drop_invalid)


READ_IMAGES_SQL = r"""
SELECT path, split_part(regexp_replace(path, '^.*/', ''), '.', 1) AS image_id, image.origin AS origin,
       image.height AS height, image.width AS width, image.nChannels AS nChannels, image.mode AS mode,
       CAST(octet_length(image.data) AS BIGINT) AS n_bytes, image.height > 0 AS valid
FROM fundus_images
"""


def file_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join key of every listed file: base name up to the first '.'."""
    return _images(spark, data_dir).select("path", file_key(F.col("path")).alias("key"))


FILE_KEY_SQL = r"""
SELECT path, split_part(regexp_replace(path, '^.*/', ''), '.', 1) AS key FROM fundus_images
"""


def file_stem_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem of every listed file: base name up to the last '.'."""
    return _images(spark, data_dir).select("path", file_stem(F.col("path")).alias("stem"))


FILE_STEM_SQL = r"""
SELECT path, regexp_replace(regexp_replace(path, '^.*/', ''), '\.[^.]*$', '') AS stem FROM fundus_images
"""


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, decodable images and distinct ids among decodable images."""
    imgs = _images(spark, data_dir).select("path", F.col("image.height").alias("height"))
    valid = F.col("height") > 0
    return imgs.agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(valid, 1)).alias("valid_images"),
        F.count_distinct(F.when(valid, file_key(F.col("path")))).alias("distinct_ids"))


DATASET_SIZE_SQL = with_ctes(IMAGES_CTE) + r"""
SELECT COUNT(*) AS files, COUNT(*) FILTER (WHERE height > 0) AS valid_images,
       COUNT(DISTINCT image_id) FILTER (WHERE height > 0) AS distinct_ids FROM imgs
"""


def invalid_image_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that are not usable images, with the reason: manifest, undecodable or bad_size."""
    imgs = _images(spark, data_dir)
    bad = imgs.where(~is_valid() | ~has_consistent_size())
    reason = (F.when(F.lower(F.col("path")).endswith(".csv"), "manifest")
              .when(F.col("image.height") <= 0, "undecodable").otherwise("bad_size"))
    return bad.select("path", file_key(F.col("path")).alias("image_id"), reason.alias("reason"))


INVALID_IMAGE_REPORT_SQL = with_ctes(IMAGES_CTE) + r"""
SELECT path, image_id,
       CASE WHEN lower(path) LIKE '%.csv' THEN 'manifest' WHEN height <= 0 THEN 'undecodable'
            ELSE 'bad_size' END AS reason
FROM imgs WHERE height <= 0 OR octet_length(data) <> height::HUGEINT * width * nChannels
"""


def read_class_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable images labelled by their class folder, all class folders in one scan."""
    return class_folder_images(_images(spark, data_dir), _folders(spark, data_dir)).select(
        "path", "image_id", "label", "split")


READ_CLASS_FOLDERS_SQL = with_ctes(IMAGES_CTE) + r"""
SELECT i.path, i.image_id, f.label, f.split FROM imgs i JOIN folder_labels f ON i.class_folder = f.folder
WHERE i.height > 0
"""


def with_label(spark: SparkSession, data_dir: str, folder: str = "training/positive",
               value: int = 1) -> DataFrame:
    """Every decodable image of one class folder with a constant label."""
    return L.with_label(_images(spark, data_dir), folder, value)


WITH_LABEL_SQL = with_ctes(IMAGES_CTE) + r"""
SELECT path, 1 AS label FROM imgs WHERE height > 0 AND class_folder = 'training/positive'
"""


def exclude_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing without manifest files (matched by base name)."""
    return L.exclude_files(_images(spark, data_dir), _manifest(spark, data_dir))


EXCLUDE_FILES_SQL = r"""
SELECT path FROM fundus_images
WHERE regexp_replace(path, '^.*/', '') NOT IN
      (SELECT DISTINCT regexp_replace(manifest, '^.*/', '') FROM grade_manifest)
"""


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids found under both a training and a test class folder of one collection.

    Pixels are compared through a SHA-256 digest computed where the image is
    read, so only digests are shuffled.
    """
    imgs = _images(spark, data_dir).where(is_valid())
    fl = _folders(spark, data_dir).select("folder", "split")
    files = imgs.select(
        collection_of(F.col("path")).alias("collection"), file_key(F.col("path")).alias("image_id"),
        class_folder(F.col("path")).alias("folder"),
        F.struct(F.col("image.height"), F.col("image.width"), F.col("image.nChannels"),
                 F.sha2(F.col("image.data"), 256)).alias("px")).join(fl, "folder")
    g = files.groupBy("collection", "image_id").agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_paths"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_paths"),
        (F.min("px") == F.max("px")).alias("same_pixels"))
    return g.where((F.col("train_paths") > 0) & (F.col("test_paths") > 0))


SPLIT_LEAKAGE_CHECK_SQL = with_ctes(IMAGES_CTE) + r"""
, f AS (SELECT regexp_extract(i.path, '^(.*)/[^/]+/[^/]+/[^/]*$', 1) AS collection, i.image_id, fl.split,
              i.height, i.width, i.nChannels, i.data
       FROM imgs i JOIN folder_labels fl ON i.class_folder = fl.folder WHERE i.height > 0)
SELECT collection, image_id, COUNT(*) FILTER (WHERE split = 'train') AS train_paths,
       COUNT(*) FILTER (WHERE split = 'test') AS test_paths,
       COUNT(DISTINCT (height, width, nChannels, md5(data::VARCHAR))) = 1 AS same_pixels
FROM f GROUP BY collection, image_id
HAVING COUNT(*) FILTER (WHERE split = 'train') > 0 AND COUNT(*) FILTER (WHERE split = 'test') > 0
"""


# ---------------------------------------------------------------- manifests

def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest line typed: seq, manifest, image_id, lenient label."""
    return typed_lines(_manifest(spark, data_dir))


READ_LABELS_SQL = with_ctes(LINES_CTE) + "SELECT seq, manifest, key AS image_id, label FROM lines"


def validate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every manifest line; clean lines and quarantined lines are written as two tables."""
    out = validate_lines(_manifest(spark, data_dir), _images(spark, data_dir)).checkpoint(eager=True)
    base = job_dir(spark, "validate_manifest", data_dir)
    write_table(out.where(F.col("status") == "ok"), f"{base}/clean", mode="overwrite")
    write_table(out.where(F.col("status") != "ok"), f"{base}/quarantine", mode="overwrite")
    return out


VALIDATE_MANIFEST_SQL = with_ctes(LINES_CTE, IMAGES_CTE) + r"""
, s AS (SELECT *, CASE
      WHEN file_name IS NULL OR regexp_replace(file_name, '^\s+|\s+$', '', 'g') = '' THEN 'no_name'
      WHEN lower(regexp_replace(file_name, '^\s+|\s+$', '', 'g')) = 'image'
           AND lower(regexp_replace(level, '^\s+|\s+$', '', 'g')) = 'level' THEN 'header'
      WHEN label IS NULL OR label NOT BETWEEN 0 AND 4 THEN 'bad_level' END AS pre FROM lines),
fst AS (SELECT manifest, key, MIN(seq) AS fseq, arg_min(label, seq) AS flabel FROM s WHERE pre IS NULL
        GROUP BY ALL),
files AS (SELECT DISTINCT folder, image_id FROM imgs)
SELECT s.seq, s.manifest, s.key AS image_id, s.label,
       COALESCE(s.pre,
         CASE WHEN fst.fseq < s.seq THEN CASE WHEN fst.flabel = s.label THEN 'repeat' ELSE 'conflict' END
              WHEN NOT EXISTS (SELECT 1 FROM files WHERE files.folder = s.folder AND files.image_id = s.key)
              THEN 'no_image' ELSE 'ok' END) AS status
FROM s LEFT JOIN fst ON s.manifest = fst.manifest AND s.key = fst.key
"""


def filter_label(spark: SparkSession, data_dir: str, label: int = 3) -> DataFrame:
    """Manifest lines of one class, compared as integers."""
    return L.filter_label(_manifest(spark, data_dir), label)


FILTER_LABEL_SQL = with_ctes(LINES_CTE) + r"""
SELECT seq, manifest, key AS image_id FROM lines WHERE file_name IS NOT NULL AND label = 3
"""


def image_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected image path of every named manifest line, inside the manifest's folder."""
    m = manifest_lines(_manifest(spark, data_dir)).where(F.col("file_name").isNotNull())
    return m.select("seq", F.concat(folder_prefix(F.col("manifest")), F.col("key"), F.lit(".jpeg")).alias("path"))


IMAGE_PATH_SQL = with_ctes(LINES_CTE) + r"""
SELECT seq, regexp_extract(manifest, '^(.*/)[^/]*$', 1) || key || '.jpeg' AS path
FROM lines WHERE file_name IS NOT NULL
"""


def number_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable lines numbered within each manifest and class in file order."""
    v = valid_lines(_manifest(spark, data_dir)).select("seq", "manifest", "label")
    return S.number_within(v, ["manifest", "label"], ["seq"], "rn").select("seq", "manifest", "label", "rn")


NUMBER_WITHIN_SQL = with_ctes(LINES_CTE) + r"""
SELECT seq, manifest, label, ROW_NUMBER() OVER (PARTITION BY manifest, label ORDER BY seq) AS rn FROM valid
"""


def take_first(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first n usable lines in file order over all manifests."""
    v = valid_lines(_manifest(spark, data_dir)).select("seq", "manifest", "image_id", "label")
    return S.take_first(v, ["seq"], n)


TAKE_FIRST_SQL = with_ctes(LINES_CTE) + r"""
SELECT seq, manifest, key AS image_id, label FROM valid ORDER BY seq LIMIT 100
"""


def class_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class's first quota usable lines per manifest, all classes in one pass."""
    return S.class_quota(_manifest(spark, data_dir), read_table(spark, data_dir, "class_quotas"))


CLASS_QUOTA_SQL = with_ctes(LINES_CTE) + r"""
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY manifest, label ORDER BY seq) AS rk FROM valid)
SELECT r.seq, r.manifest, r.label, r.key AS image_id, r.rk AS rank
FROM r JOIN class_quotas q ON r.label = q.label WHERE q.quota < 0 OR r.rk <= q.quota
"""


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images joined to every usable line with the same key, across all manifests."""
    return L.attach_labels(_images(spark, data_dir), _manifest(spark, data_dir))


ATTACH_LABELS_SQL = with_ctes(LINES_CTE, IMAGES_CTE) + r"""
SELECT i.path, v.seq, i.image_id, v.label FROM imgs i JOIN valid v ON i.image_id = v.key WHERE i.height > 0
"""


def lookup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images in manifest folders with the label of the first line naming them (null when none)."""
    return L.lookup_labels(_images(spark, data_dir), _manifest(spark, data_dir), on_missing="null")


LOOKUP_LABELS_SQL = with_ctes(LINES_CTE, IMAGES_CTE) + r"""
SELECT i.path, i.image_id, f.label, f.seq
FROM imgs i LEFT JOIN firsts f ON i.folder = f.folder AND i.image_id = f.key
WHERE i.height > 0 AND i.folder IN (SELECT regexp_replace(manifest, '/[^/]*$', '') FROM grade_manifest)
"""


def select_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files in a manifest's folder that a named line of it names, once each."""
    return L.select_images(_images(spark, data_dir), _manifest(spark, data_dir))


SELECT_IMAGES_SQL = with_ctes(LINES_CTE, IMAGES_CTE) + r"""
SELECT DISTINCT l.manifest, i.path, i.image_id
FROM imgs i JOIN lines l ON i.folder = l.folder AND i.image_id = l.key WHERE l.file_name IS NOT NULL
"""


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys a manifest names that have no file in its folder."""
    return L.missing_files(_manifest(spark, data_dir), _images(spark, data_dir))


MISSING_FILES_SQL = with_ctes(LINES_CTE, IMAGES_CTE) + r"""
, named AS (SELECT * FROM lines WHERE file_name IS NOT NULL
              AND regexp_replace(file_name, '^\s+|\s+$', '', 'g') <> ''
              AND NOT (regexp_replace(file_name, '^\s+|\s+$', '', 'g') = 'image'
                       AND COALESCE(regexp_replace(level, '^\s+|\s+$', '', 'g'), '') = 'level'))
SELECT manifest, key AS image_id, COUNT(*) AS lines, MIN(seq) AS first_seq FROM named n
WHERE NOT EXISTS (SELECT 1 FROM imgs i WHERE i.folder = n.folder AND i.image_id = n.key)
GROUP BY manifest, key
"""


def zip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n-th image of a manifest's folder (by path) paired with its n-th usable line."""
    return L.zip_labels(_images(spark, data_dir), _manifest(spark, data_dir))


ZIP_LABELS_SQL = with_ctes(LINES_CTE, IMAGES_CTE) + r"""
, m AS (SELECT DISTINCT manifest, regexp_replace(manifest, '/[^/]*$', '') AS folder FROM grade_manifest),
ip AS (SELECT m.manifest, i.path, ROW_NUMBER() OVER (PARTITION BY m.manifest ORDER BY i.path) AS position
       FROM imgs i JOIN m ON i.folder = m.folder WHERE i.height > 0),
lp AS (SELECT manifest, seq, label, ROW_NUMBER() OVER (PARTITION BY manifest ORDER BY seq) AS position
       FROM valid)
SELECT ip.manifest, ip.position, ip.path, lp.seq, lp.label
FROM ip JOIN lp ON ip.manifest = lp.manifest AND ip.position = lp.position
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folder-labelled and manifest-labelled images stacked, duplicates kept."""
    imgs, man = _images(spark, data_dir), _manifest(spark, data_dir)
    folder = class_folder_images(imgs, _folders(spark, data_dir)).select(
        F.lit("folder").alias("source"), "path", "image_id", "label")
    manifest = L.manifest_line_images(imgs, man).select(
        F.lit("manifest").alias("source"), "path", "image_id", "label")
    return L.union_all(folder, manifest)


UNION_ALL_SQL = with_ctes(LINES_CTE, IMAGES_CTE) + r"""
SELECT 'folder' AS source, i.path, i.image_id, f.label
FROM imgs i JOIN folder_labels f ON i.class_folder = f.folder WHERE i.height > 0
UNION ALL
SELECT 'manifest', i.path, i.image_id, v.label
FROM imgs i JOIN valid v ON i.folder = v.folder AND i.image_id = v.key WHERE i.height > 0
"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled images per class, from class folders and from manifests; every class listed."""
    imgs, man = _images(spark, data_dir), _manifest(spark, data_dir)
    folder = (class_folder_images(imgs, _folders(spark, data_dir)).groupBy("label")
              .agg(F.count_distinct("image_id").alias("n")).withColumn("source", F.lit("folder")))
    manifest = (L.manifest_labelled(imgs, man).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("source", F.lit("manifest")))
    grid = spark.createDataFrame([(src, c) for src in ("folder", "manifest") for c in range(NUM_CLASSES)],
                                 "source string, label int")
    counts = folder.unionByName(manifest)
    return (grid.join(counts, ["source", "label"], "left")
            .select("source", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


CLASS_COUNTS_SQL = with_ctes(LINES_CTE, IMAGES_CTE, LABELLED_CTE) + r"""
, grid AS (SELECT s.source, l.label FROM (VALUES ('folder'), ('manifest')) s(source),
                  (SELECT range::INTEGER AS label FROM range(5)) l),
fc AS (SELECT f.label, COUNT(DISTINCT i.image_id) AS n FROM imgs i JOIN folder_labels f
       ON i.class_folder = f.folder WHERE i.height > 0 GROUP BY f.label),
mc AS (SELECT label, COUNT(*) AS n FROM labelled GROUP BY label)
SELECT g.source, g.label, CAST(COALESCE(CASE WHEN g.source = 'folder' THEN fc.n ELSE mc.n END, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN fc ON g.label = fc.label LEFT JOIN mc ON g.label = mc.label
"""


def write_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-folder images with labels written partitioned by split and label, then read back."""
    imgs = class_folder_images(_images(spark, data_dir), _folders(spark, data_dir), keep_pixels=True)
    out = imgs.select("path", "image_id", "split", "label", "image.height", "image.width",
                      "image.nChannels", "image.mode", "image.data")
    target = f"{job_dir(spark, 'write_images', data_dir)}/images"
    write_table(out, target, partition_by=["split", "label"], mode="overwrite")
    return spark.read.parquet(target).select("path", "image_id", "split", "label", "height", "width",
                                             "nChannels", "mode", "data")


WRITE_IMAGES_SQL = with_ctes(IMAGES_CTE) + r"""
SELECT i.path, i.image_id, f.split, f.label, i.height, i.width, i.nChannels, fi.image.mode AS mode, i.data
FROM imgs i JOIN folder_labels f ON i.class_folder = f.folder JOIN fundus_images fi ON fi.path = i.path
WHERE i.height > 0
"""


# ---------------------------------------------------------------- extraction

def _with_files(taken: DataFrame, images: DataFrame) -> DataFrame:
    """Add ``folder`` and ``found``: whether the manifest's folder holds a file of that id."""
    keys = image_keys(images).withColumn("found", F.lit(True))
    return (taken.withColumn("folder", parent_folder(F.col("manifest"))).join(keys, ["folder", "image_id"], "left")
            .withColumn("found", F.coalesce("found", F.lit(False))))


def _write_extraction(taken: DataFrame, images: DataFrame, base: str) -> None:
    """Write the taken lines as a manifest, the lines without a file, and a copy of the named images per label."""
    write_manifest(taken, f"{base}/manifest", mode="overwrite")
    write_table(taken.where(~F.col("found")).drop("folder"), f"{base}/missing", mode="overwrite")
    wanted = taken.where("found").select("folder", "image_id", "label").distinct()
    files = images.select("path", parent_folder(F.col("path")).alias("folder"), file_key(F.col("path")).alias("image_id")).distinct()
    chosen = files.join(wanted, ["folder", "image_id"]).select("path", "label")
    for i, part in enumerate(fetch_late(images, chosen)):
        copy_images(part.select("path", "label", "image"), f"{base}/images", mode="append" if i else "overwrite")


def extract_class_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest, each class's first quota lines; writes the output manifest, copies and missing list.

    Columns: seq, manifest, image_id, label, found. Missing files still use quota.
    """
    imgs = _images(spark, data_dir)
    taken = S.quota_lines(_manifest(spark, data_dir), read_table(spark, data_dir, "class_quotas"))
    out = _with_files(taken, imgs).checkpoint()
    _write_extraction(out, imgs, job_dir(spark, "extract_class_subset", data_dir))
    return out.select("seq", "manifest", "image_id", "label", "found")


EXTRACT_CLASS_SUBSET_SQL = with_ctes(LINES_CTE, IMAGES_CTE) + r"""
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY manifest, label ORDER BY seq) AS rk FROM valid),
files AS (SELECT DISTINCT folder, image_id FROM imgs)
SELECT r.seq, r.manifest, r.key AS image_id, r.label,
       EXISTS (SELECT 1 FROM files WHERE files.folder = r.folder AND files.image_id = r.key) AS found
FROM r JOIN class_quotas q ON r.label = q.label WHERE q.quota < 0 OR r.rk <= q.quota
"""


def resume_class_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next batch after each (manifest, class) cursor; the batch is written first, then new cursors."""
    man = _manifest(spark, data_dir)
    batch = S.next_class_batch(man, read_table(spark, data_dir, "extract_cursor"),
                               read_table(spark, data_dir, "class_quotas")).checkpoint(eager=True)
    base = job_dir(spark, "resume_class_extraction", data_dir)
    write_table(batch.withColumn("_m", F.col("manifest")), f"{base}/batches",
                partition_by=["_m", "label", "batch_id"], dynamic=True, mode="overwrite")
    write_table(S.new_cursors(batch).withColumn("_m", F.col("manifest")), f"{base}/cursor_updates",
                partition_by=["_m", "label", "batch_id"], dynamic=True, mode="overwrite")
    return batch


RESUME_CLASS_EXTRACTION_SQL = with_ctes(LINES_CTE) + r"""
, cur AS (SELECT manifest, label, MAX(batch_id) AS b, arg_max(last_seq, batch_id) AS ls
          FROM extract_cursor GROUP BY manifest, label),
p AS (SELECT v.*, COALESCE(c.b, 0) + 1 AS batch_id FROM valid v
      LEFT JOIN cur c ON v.manifest = c.manifest AND v.label = c.label
      WHERE c.ls IS NULL OR v.seq > c.ls),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY manifest, label ORDER BY seq) AS rk FROM p)
SELECT r.seq, r.manifest, r.label, CAST(r.batch_id AS BIGINT) AS batch_id, r.key AS image_id
FROM r JOIN class_quotas q ON r.label = q.label WHERE q.quota < 0 OR r.rk <= q.quota
"""


def extract_until_exhausted(spark: SparkSession, data_dir: str, batches: int | None = None) -> DataFrame:
    """Repeat the per-class extraction until nothing is left: every taken line with its batch.

    Each run continues from the cursors that the last one wrote and takes up
    to ``batches`` quotas per manifest and class; by default all, so that the
    second run finds nothing. Writes one output manifest, the named images,
    the lines without a file and the final cursors.
    """
    imgs, man, quotas = _images(spark, data_dir), _manifest(spark, data_dir), read_table(spark, data_dir, "class_quotas")
    base = job_dir(spark, "extract_until_exhausted", data_dir)
    columns = ["manifest", "label", "batch_id", "last_seq", "last_image_id"]
    write_table(read_table(spark, data_dir, "extract_cursor").select(*columns), f"{base}/cursors/run=0", mode="overwrite")
    run = 0
    while True:
        cursors = [spark.read.parquet(f"{base}/cursors/run={k}").select(*columns) for k in range(run + 1)]
        batch = S.next_class_batch(man, L.union_all(*cursors), quotas, batches).checkpoint()
        if batch.isEmpty():
            break
        run += 1
        write_table(batch, f"{base}/taken/run={run}", mode="overwrite")
        write_table(S.new_cursors(batch), f"{base}/cursors/run={run}", mode="overwrite")
    runs = [batch] + [spark.read.parquet(f"{base}/taken/run={k}") for k in range(1, run + 1)]
    out = _with_files(L.union_all(*runs), imgs).checkpoint()
    _write_extraction(out, imgs, base)
    latest = L.union_all(*cursors).groupBy("manifest", "label").agg(
        F.max_by(F.struct("batch_id", "last_seq", "last_image_id"), "batch_id").alias("c"))
    write_table(latest.select("manifest", "label", "c.*"), f"{base}/final_cursors", mode="overwrite")
    return out.select("seq", "manifest", "label", "batch_id", "image_id", "found")


EXTRACT_UNTIL_EXHAUSTED_SQL = with_ctes(LINES_CTE, IMAGES_CTE) + r"""
, cur AS (SELECT manifest, label, MAX(batch_id) AS b, arg_max(last_seq, batch_id) AS ls
          FROM extract_cursor GROUP BY manifest, label),
p AS (SELECT v.*, COALESCE(c.b, 0) AS b, q.quota,
             ROW_NUMBER() OVER (PARTITION BY v.manifest, v.label ORDER BY v.seq) - 1 AS place
      FROM valid v LEFT JOIN cur c ON v.manifest = c.manifest AND v.label = c.label
      JOIN class_quotas q ON v.label = q.label WHERE q.quota <> 0 AND (c.ls IS NULL OR v.seq > c.ls)),
files AS (SELECT DISTINCT folder, image_id FROM imgs)
SELECT seq, manifest, label, CAST(b + 1 + CASE WHEN quota < 0 THEN 0 ELSE place // quota END AS BIGINT) AS batch_id,
       key AS image_id, EXISTS (SELECT 1 FROM files WHERE files.folder = p.folder AND files.image_id = key) AS found
FROM p
"""


# ---------------------------------------------------------------- splits

def _labelled(spark, d):
    return L.manifest_labelled(_images(spark, d), _manifest(spark, d)).select("path", "image_id", "label")


def split_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled images split 60/40 by a seeded hash of the id (seed 0)."""
    return S.split_per_class(_labelled(spark, data_dir), 0.6, seed=0)


SPLIT_PER_CLASS_SQL = with_ctes(LINES_CTE, IMAGES_CTE, LABELLED_CTE) + f"""
SELECT path, image_id, label, {seeded_hash_sql("0", "image_id")} AS h,
       CASE WHEN {seeded_hash_sql("0", "image_id")} < 0.6 THEN 'train' ELSE 'test' END AS split
FROM labelled
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(0.2 n) labelled images, first by seeded hash (seed 4), held out as 'test'."""
    return S.holdout_split(_labelled(spark, data_dir), 0.2, seed=4).select("path", "image_id", "label", "split")


HOLDOUT_SPLIT_SQL = with_ctes(LINES_CTE, IMAGES_CTE, LABELLED_CTE) + f"""
, r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY {seeded_hash_sql("4", "image_id")}, image_id, path) AS rk,
               COUNT(*) OVER () AS n FROM labelled)
SELECT path, image_id, label, CASE WHEN rk <= CEIL(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled images in a repeatable random order (seed 2) with their 0-based position."""
    return S.shuffle_rows(_labelled(spark, data_dir), seed=2).select("path", "image_id", "label", "position")


SHUFFLE_ROWS_SQL = with_ctes(LINES_CTE, IMAGES_CTE, LABELLED_CTE) + f"""
SELECT path, image_id, label,
       ROW_NUMBER() OVER (ORDER BY {seeded_hash_sql("2", "image_id")}, image_id, path) - 1 AS position
FROM labelled
"""


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled images dealt into batches of 8 for 3 epochs, reshuffled per epoch, short batches dropped."""
    return S.epoch_batches(_labelled(spark, data_dir), 8, 3).select(
        F.col("epoch").cast("int").alias("epoch"), "batch", "path", "image_id", "label")


EPOCH_BATCHES_SQL = with_ctes(LINES_CTE, IMAGES_CTE, LABELLED_CTE) + f"""
, e AS (SELECT range::INTEGER AS epoch FROM range(3)),
r AS (SELECT e.epoch, l.*, ROW_NUMBER() OVER (PARTITION BY e.epoch
         ORDER BY {seeded_hash_sql("e.epoch", "l.image_id")}, l.image_id, l.path) - 1 AS p,
         COUNT(*) OVER (PARTITION BY e.epoch) AS n
      FROM labelled l, e)
SELECT epoch, CAST(p // 8 AS BIGINT) AS batch, path, image_id, label FROM r WHERE p // 8 < n // 8
"""


# ---------------------------------------------------------------- curation monitoring

def extraction_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest and class: usable lines, lines already taken by the latest cursor, pending lines,
    the quota, and how many lines the next batch will take.

    The cursor is the (manifest, class) row with the highest batch_id; a pair
    without one has taken nothing. A quota of 0 takes none, a negative quota
    takes every pending line.
    """
    lines = valid_lines(_manifest(spark, data_dir))
    cursor = (read_table(spark, data_dir, "extract_cursor").groupBy("manifest", "label")
              .agg(F.max("batch_id").alias("batch_id"), F.max_by("last_seq", "batch_id").alias("last_seq"))
              .select("manifest", F.col("label").cast("int").alias("label"), "batch_id", "last_seq"))
    quotas = read_table(spark, data_dir, "class_quotas").select(F.col("label").cast("int").alias("label"), "quota")
    per = (lines.join(cursor, ["manifest", "label"], "left")
           .groupBy("manifest", "label")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.count(F.when(F.col("seq") <= F.col("last_seq"), 1)).alias("taken"),
                F.coalesce(F.max("batch_id"), F.lit(0)).cast("bigint").alias("batches")))
    out = per.join(quotas, "label", "left").withColumn("pending", F.col("lines") - F.col("taken"))
    nxt = (F.when(F.col("quota").isNull() | (F.col("quota") == 0), F.lit(0))
           .when(F.col("quota") < 0, F.col("pending"))
           .otherwise(F.least(F.col("quota").cast("bigint"), F.col("pending"))))
    return out.select("manifest", "label", "lines", "taken", "pending", "batches",
                      F.col("quota").cast("int").alias("quota"), nxt.cast("bigint").alias("next_batch"))


EXTRACTION_PROGRESS_SQL = with_ctes(LINES_CTE) + r"""
, cur AS (SELECT manifest, label, MAX(batch_id) AS b, arg_max(last_seq, batch_id) AS ls
          FROM extract_cursor GROUP BY manifest, label),
per AS (SELECT v.manifest, v.label, COUNT(*) AS lines,
               COUNT(*) FILTER (WHERE v.seq <= c.ls) AS taken, CAST(COALESCE(MAX(c.b), 0) AS BIGINT) AS batches
        FROM valid v LEFT JOIN cur c ON v.manifest = c.manifest AND v.label = c.label
        GROUP BY v.manifest, v.label)
SELECT p.manifest, p.label, p.lines, p.taken, p.lines - p.taken AS pending, p.batches, q.quota,
       CAST(CASE WHEN q.quota IS NULL OR q.quota = 0 THEN 0 WHEN q.quota < 0 THEN p.lines - p.taken
                 ELSE LEAST(q.quota, p.lines - p.taken) END AS BIGINT) AS next_batch
FROM per p LEFT JOIN class_quotas q ON p.label = q.label
"""


def manifest_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys graded more than one way by the usable lines of one manifest: lines, grades (sorted), first grade."""
    lines = valid_lines(_manifest(spark, data_dir))
    g = lines.groupBy("manifest", "image_id").agg(
        F.count(F.lit(1)).alias("lines"), F.array_sort(F.collect_set("label")).alias("grades"),
        F.min_by("label", "seq").alias("first_label"))
    return g.where(F.size("grades") > 1)


MANIFEST_CONFLICTS_SQL = with_ctes(LINES_CTE) + r"""
SELECT manifest, key AS image_id, COUNT(*) AS lines, list_sort(list_distinct(list(label))) AS grades,
       arg_min(label, seq) AS first_label
FROM valid GROUP BY manifest, key HAVING COUNT(DISTINCT label) > 1
"""

