"""Repeatable sampling, splitting and ordering of labelled rows.

Randomness comes from ``seeded_hash`` of an id, never from ``rand()``, so the
same rows land in the same part on every run and cluster size. Positions come
from ``rank_rows``, which numbers rows without funnelling a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash
from ..sources.manifests import valid_lines
from .ranking import rank_rows
from .selection import first_rows


def number_within(df: DataFrame, by: list[str], order_by: list[str], name: str = "rn") -> DataFrame:
    """1-based row number within each group, in ``order_by`` order."""
    return rank_rows(df, by, order_by, name)


def take_first(df: DataFrame, order_by: list[str], n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a distributed top-n)."""
    return df.orderBy(*order_by).limit(n)


def _wanted(lines: DataFrame, quotas: DataFrame) -> DataFrame:
    """Lines of classes that have a quota other than 0, with that quota."""
    return lines.join(quotas.where("quota <> 0").select(F.col("label").cast("int").alias("label"), "quota"), "label")


def quota_lines(manifest: DataFrame, quotas: DataFrame) -> DataFrame:
    """Each class's first ``quota`` usable lines per manifest, in file order, all classes in one pass.

    quota 0 takes none, a negative quota takes all, a short class gives what
    it has; repeated lines each use quota. Columns: seq, manifest, label, image_id.
    """
    lines = _wanted(valid_lines(manifest), quotas)
    return first_rows(lines, ["manifest", "label"], "seq", "quota").select("seq", "manifest", "label", "image_id")


def class_quota(manifest: DataFrame, quotas: DataFrame) -> DataFrame:
    """The lines of ``quota_lines`` with their ``rank`` among those of their manifest and class; only they are numbered."""
    return rank_rows(quota_lines(manifest, quotas), ["manifest", "label"], ["seq"], "rank")


def next_class_batch(manifest: DataFrame, cursor: DataFrame, quotas: DataFrame,
                     batches: int | None = 1) -> DataFrame:
    """Resume a per-class extraction after each (manifest, label)'s latest cursor.

    The cursor of a pair is its row with the highest batch_id; a pair without
    one starts before the first line with batch_id 0. Returns the next batch:
    seq, manifest, label, batch_id (cursor's + 1), image_id. ``batches`` takes
    several batches of one quota each in the same pass, None all that are left.
    A cursor whose last_seq is not a line of its manifest fails the job.
    """
    current = (cursor.groupBy("manifest", "label")
               .agg(F.max_by(F.struct("batch_id", "last_seq"), "batch_id").alias("c"))
               .select("manifest", F.col("label").cast("int").alias("label"),
                       F.col("c.batch_id").alias("cur_batch"), F.col("c.last_seq").alias("last_seq")))
    known = manifest.select("manifest", F.col("seq").alias("last_seq"))
    unknown = current.join(known, ["manifest", "last_seq"], "left_anti")
    checked = current.join(
        unknown.select("manifest", "label", F.lit(True).alias("_bad")), ["manifest", "label"], "left")
    checked = checked.withColumn("cur_batch", F.when(F.col("_bad"), F.raise_error(F.concat(
        F.lit("cursor seq is not a line of its manifest: "), F.col("manifest"))))
        .otherwise(F.col("cur_batch"))).drop("_bad")
    lines = valid_lines(manifest).join(checked, ["manifest", "label"], "left")
    pending = (lines.where(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
               .withColumn("batch_id", F.coalesce(F.col("cur_batch"), F.lit(0)).cast("bigint") + 1))
    wanted, columns = _wanted(pending, quotas), ["seq", "manifest", "label", "batch_id", "image_id"]
    if batches is not None:
        most = F.col("quota").cast("bigint") * batches
        wanted = first_rows(wanted.withColumn("most", most), ["manifest", "label"], "seq", "most")
    if batches == 1:
        return wanted.select(columns)
    ranked = rank_rows(wanted, ["manifest", "label"], ["seq"], "rank")
    more = F.when(F.col("quota") < 0, 0).otherwise(F.floor((F.col("rank") - 1) / F.col("quota")))
    return ranked.withColumn("batch_id", F.col("batch_id") + more).select(columns)


def new_cursors(batch: DataFrame) -> DataFrame:
    """One cursor row per non-empty (manifest, label) batch: its last seq and key."""
    return (batch.groupBy("manifest", "label", "batch_id")
            .agg(F.max_by(F.struct("seq", "image_id"), "seq").alias("last"))
            .select("manifest", "label", "batch_id", F.col("last.seq").alias("last_seq"),
                    F.col("last.image_id").alias("last_image_id")))


def split_per_class(df: DataFrame, train_share: float = 0.6, seed: int = 0,
                    id_col: str = "image_id") -> DataFrame:
    """Add ``h`` (seeded hash of the id) and ``split``: 'train' below ``train_share``, else 'test'.

    Thresholding a per-id uniform number splits every class at about the same
    rate without a shuffle; it is the same on every run.
    """
    h = seeded_hash(seed, F.col(id_col))
    return (df.withColumn("h", h)
            .withColumn("split", F.when(F.col("h") < train_share, "train").otherwise("test")))


def shuffle_rows(df: DataFrame, seed: int = 2, id_col: str = "image_id",
                 tie_cols: tuple[str, ...] = ("path",)) -> DataFrame:
    """Add ``position``: 0-based place in a repeatable random order (hash, then id, then ties)."""
    keyed = df.withColumn("_h", seeded_hash(seed, F.col(id_col)))
    ranked = rank_rows(keyed, [], ["_h", id_col, *tie_cols], "position")
    return ranked.withColumn("position", F.col("position") - 1).drop("_h")


def holdout_split(df: DataFrame, test_size: float = 0.2, seed: int = 4, id_col: str = "image_id",
                  tie_cols: tuple[str, ...] = ("path",)) -> DataFrame:
    """Exactly ceil(test_size * n) rows, first by seeded hash, are 'test'; the rest 'train'."""
    import math
    ranked = shuffle_rows(df, seed, id_col, tie_cols)
    n = ranked.count()  # reads the materialised ranking, not the input again
    n_test = math.ceil(round(test_size * n, 9))
    return (ranked.withColumn("split", F.when(F.col("position") < n_test, "test").otherwise("train"))
            .drop("position"))


def epoch_batches(df: DataFrame, batch_size: int = 8, epochs: int = 3, id_col: str = "image_id",
                  tie_cols: tuple[str, ...] = ("path",)) -> DataFrame:
    """Deal rows into batches of ``batch_size`` per epoch, reshuffled each epoch by seed = epoch.

    Batches under ``batch_size`` are dropped, so each epoch has n div batch_size.
    """
    per_epoch = (df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
                 .withColumn("_h", seeded_hash(F.col("epoch"), F.col(id_col))))
    ranked = rank_rows(per_epoch, ["epoch"], ["_h", id_col, *tie_cols], "_p")
    full = ranked.where(F.col("epoch") == 0).count() // batch_size
    return (ranked.withColumn("batch", F.floor((F.col("_p") - 1) / batch_size).cast("bigint"))
            .where(F.col("batch") < full).drop("_h", "_p"))

