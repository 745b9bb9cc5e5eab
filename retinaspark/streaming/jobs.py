"""Streaming jobs: clean score log, daily accuracy, current labels, scoring of arriving images.

Each job drains what has arrived (``availableNow``) and returns the table it
maintains; run again, it continues from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import is_valid_line, line_key, parse_level
from ..functions.paths import file_key
from ..operators import models as M
from ..session import job_dir, path_exists, ship_package
from ..sources.scores import REGRESSOR
from ..plans.sql_common import LINES_CTE, with_ctes
from .common import append_changes, append_files, read_current, table_stream


def stream_dedup_scores(spark: SparkSession, data_dir: str, watermark: str | None = None,
        files_per_batch: int | None = None) -> DataFrame:
    """Append each scoring event once to a clean table, dropping repeated deliveries.

    Without ``watermark`` the set of seen ids is kept for the life of the job
    (exact for any lateness). With a delay such as '7 days' on event_time the
    state is bounded, and copies arriving later than that are no longer
    recognised.
    """
    base = job_dir(spark, "stream_dedup_scores", data_dir)
    src = table_stream(spark, data_dir, "scoring_log", files_per_batch)
    if watermark:
        clean = src.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["score_id"])
    else:
        clean = src.dropDuplicates(["score_id"])
    append_files(clean, f"{base}/clean", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/clean")


def stream_windowed_accuracy(spark: SparkSession, data_dir: str, lateness: str = "24 hours",
        files_per_batch: int | None = None) -> DataFrame:
    """Daily accuracy per model from the score stream, accepting rows up to one day late.

    Rows whose ingest_time is more than ``lateness`` after event_time are left
    out. The event-time watermark trails by the same delay, so a day's window
    stops changing (and its state is dropped) once the stream is a day past it.
    Two tables are kept: ``final_windows`` receives each window once, when it
    can no longer change; ``windows`` holds the latest value of every window,
    including the days still open, and is what the job returns.
    """
    base = job_dir(spark, "stream_windowed_accuracy", data_dir)
    src = table_stream(spark, data_dir, "scoring_log", files_per_batch)
    rows = src.where((F.col("model") != REGRESSOR) & F.col("split").isin("train", "test")
                     & F.col("label").isNotNull() & F.col("prediction").isNotNull()
                     & (F.col("ingest_time") <= F.col("event_time") + F.expr(f"INTERVAL {lateness}")))
    hit = (F.col("label").cast("double") == F.col("prediction")).cast("long")
    daily = (rows.withWatermark("event_time", lateness)
             .dropDuplicates(["score_id", "event_time"])
             .groupBy("model", F.window("event_time", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("correct")))
    out = daily.select("model", F.col("w.start").alias("window_start"), "n", "correct")
    # final windows: appended exactly once, when the watermark has passed them
    append_files(out, f"{base}/final_windows", f"{base}/checkpoint_final")
    # current windows: every change, keyed by (model, window_start)
    append_changes(out, f"{base}/windows", f"{base}/checkpoint")
    cur = read_current(spark, f"{base}/windows", ["model", "window_start"], "model string, window_start timestamp, n bigint, correct bigint")
    return cur.select("model", "window_start", "n", "correct",
                      (F.col("correct") / F.col("n")).alias("accuracy"))


def stream_label_upsert(spark: SparkSession, data_dir: str,
        files_per_batch: int | None = None) -> DataFrame:
    """Keep a current label table from arriving manifest lines; quarantine invalid lines.

    The first usable line (lowest seq) per manifest and key holds; later
    lines never replace it. Invalid lines are appended to a quarantine table
    by a second query over the same source.
    """
    base = job_dir(spark, "stream_label_upsert", data_dir)
    src = table_stream(spark, data_dir, "grade_manifest", files_per_batch)
    label = parse_level(F.col("level"))
    typed = src.select("seq", "manifest", line_key(F.col("file_name")).alias("image_id"),
                       label.alias("label"), is_valid_line(F.col("file_name"), label).alias("valid"),
                       "file_name", "level")
    bad = typed.where(~F.col("valid")).select("seq", "manifest", "file_name", "level")
    append_files(bad, f"{base}/quarantine", f"{base}/checkpoint_quarantine")
    firsts = (typed.where("valid").groupBy("manifest", "image_id")
              .agg(F.min(F.struct("seq", "label")).alias("f"))
              .select("manifest", "image_id", F.col("f.label").alias("label"), F.col("f.seq").alias("seq")))
    append_changes(firsts, f"{base}/labels", f"{base}/checkpoint_labels")
    cur = read_current(spark, f"{base}/labels", ["manifest", "image_id"], "manifest string, image_id string, label int, seq bigint")
    return cur.select("manifest", "image_id", "label", "seq")


def stream_score_new_images(spark: SparkSession, data_dir: str,
        files_per_batch: int | None = None) -> DataFrame:
    """Score arriving image files with the saved folder naive Bayes model; append predictions once each.

    The model is loaded, never refitted; if the folder training job has not
    saved one yet, it runs first. Each micro-batch is scored as a static
    DataFrame and written to a folder named by its batch id, so a replayed
    batch replaces its own output.
    """
    from ..plans.training import folder_classifier_train_test, folder_model_path

    path = folder_model_path(spark, data_dir)
    if not path_exists(spark, f"{path}/metadata"):
        folder_classifier_train_test(spark, data_dir)
    model = M.load_model(path)
    ship_package(spark)
    base = job_dir(spark, "stream_score_new_images", data_dir)
    src = table_stream(spark, data_dir, "fundus_images", files_per_batch).where(F.col("image.height") > 0)

    def score(batch: DataFrame) -> DataFrame:
        return model.transform(batch.select("path", "image")).select(
            "path", file_key(F.col("path")).alias("image_id"), "prediction")

    append_changes(src, f"{base}/predictions", f"{base}/checkpoint", output_mode="append", transform=score)
    cur = read_current(spark, f"{base}/predictions", ["path"], "path string, image_id string, prediction double")
    return cur.select("path", "image_id", "prediction")


STREAM_DEDUP_SCORES_SQL = "SELECT DISTINCT * FROM scoring_log"

STREAM_WINDOWED_ACCURACY_SQL = """
WITH ev AS (SELECT DISTINCT ON (score_id) * FROM scoring_log)
SELECT model, time_bucket(INTERVAL 1 day, event_time AT TIME ZONE 'UTC') AS window_start, COUNT(*) AS n,
       SUM(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS correct,
       AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ev WHERE model <> 'tree_regressor' AND split IN ('train', 'test') AND label IS NOT NULL
  AND prediction IS NOT NULL AND ingest_time - event_time <= INTERVAL 24 hours
GROUP BY ALL
"""

STREAM_LABEL_UPSERT_SQL = with_ctes(LINES_CTE) + "SELECT manifest, key AS image_id, label, seq FROM firsts"
