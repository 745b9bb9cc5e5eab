"""Streams fed in several arrival-ordered files give the same tables as the SQL over all rows."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from retinaspark.session import job_dir
from retinaspark.streaming import jobs as streams
from retinaspark.streaming import quotas

from helpers import as_rows, data_root, duck

TABLES = ["fundus_images", "grade_manifest", "folder_labels", "class_quotas", "extract_cursor",
          "image_features", "scoring_log"]


def _arriving(src: str, dst: str, table: str, order: str, parts: int) -> None:
    """Copy ``src`` into ``dst`` with ``table`` split into ``parts`` files in ``order``, oldest first.

    The file times are set by the test to stage an arrival order.
    """
    os.makedirs(dst, exist_ok=True)
    for t in TABLES:
        if t != table:
            shutil.copy(f"{src}/{t}.parquet", f"{dst}/{t}.parquet")
    rows = pq.read_table(f"{src}/{table}.parquet").sort_by(order)
    folder = f"{dst}/{table}.parquet"
    os.makedirs(folder)
    step = -(-rows.num_rows // parts)
    for i in range(parts):
        f = f"{folder}/part-{i:05d}.parquet"
        pq.write_table(rows.slice(i * step, step), f)
        os.utime(f, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


@pytest.mark.parametrize("job,sql", [
    (streams.stream_dedup_scores, streams.STREAM_DEDUP_SCORES_SQL),
    (streams.stream_windowed_accuracy, streams.STREAM_WINDOWED_ACCURACY_SQL),
])
def test_score_streams_over_many_batches(spark, scratch, job, sql):
    src = f"{data_root()}/sf0.01"
    d = f"{scratch}/data"
    _arriving(src, d, "scoring_log", "ingest_time", 6)
    first = as_rows(job(spark, d, files_per_batch=1).collect())
    assert first == as_rows(duck(src).execute(sql).fetchall())
    assert as_rows(job(spark, d, files_per_batch=1).collect()) == first  # restart from the checkpoint: no repeats


@pytest.mark.parametrize("parts,late", [(5, 0), (4, 1)])
def test_quotas_drawn_from_arriving_lines_equal_one_run(spark, scratch, parts, late):
    """Lines arrive in several batches; ``late`` files come only after a first run has ended."""
    src, d = f"{data_root()}/sf0.01", f"{scratch}/data"
    _arriving(src, d, "grade_manifest", "seq", parts)
    folder = f"{d}/grade_manifest.parquet"
    held_back = sorted(os.listdir(folder))[parts - late :]
    for name in held_back:
        os.rename(f"{folder}/{name}", f"{scratch}/{name}")
    if late:
        assert quotas.stream_class_extraction(spark, d, files_per_batch=1).count() > 0
    for name in held_back:
        os.rename(f"{scratch}/{name}", f"{folder}/{name}")
    want = as_rows(duck(src).execute(quotas.STREAM_CLASS_EXTRACTION_SQL).fetchall())
    for _ in range(2):  # started again, it neither loses nor repeats a line
        assert as_rows(quotas.stream_class_extraction(spark, d, files_per_batch=1).collect()) == want
    cursors = spark.read.parquet(f"{job_dir(spark, 'stream_class_extraction', d)}/cursors").collect()
    last = {}
    for seq, manifest, label, *_ in sorted(want, key=lambda r: r[0]):
        last[manifest, label] = seq
    assert {(c.manifest, c.label): c.last_seq for c in cursors} == last


def test_label_stream_over_many_batches(spark, scratch):
    src = f"{data_root()}/odd"
    d = f"{scratch}/data"
    _arriving(src, d, "grade_manifest", "seq", 5)
    got = as_rows(streams.stream_label_upsert(spark, d, files_per_batch=1).collect())
    assert got == as_rows(duck(src).execute(streams.STREAM_LABEL_UPSERT_SQL).fetchall())
    assert as_rows(streams.stream_label_upsert(spark, d, files_per_batch=1).collect()) == got
    from retinaspark.plans.sql_common import LINES_CTE, with_ctes
    from retinaspark.session import job_dir
    invalid = {r[0] for r in duck(src).execute(with_ctes(LINES_CTE) + "SELECT seq FROM lines EXCEPT SELECT seq FROM valid")
               .fetchall()}
    quarantine = spark.read.parquet(f"{job_dir(spark, 'stream_label_upsert', d)}/quarantine").collect()
    assert sorted(r.seq for r in quarantine) == sorted(invalid)


def test_image_scoring_stream_over_many_batches(spark, scratch):
    src = f"{data_root()}/sf0.01"
    d = f"{scratch}/data"
    _arriving(src, d, "fundus_images", "path", 4)
    first = streams.stream_score_new_images(spark, d, files_per_batch=1).collect()
    valid = {p for (p,) in duck(src).execute("SELECT path FROM fundus_images WHERE image.height > 0").fetchall()}
    assert sorted(r.path for r in first) == sorted(valid)
    assert all(r.prediction in (0.0, 1.0, 2.0, 3.0, 4.0) for r in first)
    again = streams.stream_score_new_images(spark, d, files_per_batch=1).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_final_windows_are_written_once_and_agree(spark, scratch):
    src = f"{data_root()}/sf0.01"
    d = f"{scratch}/data"
    _arriving(src, d, "scoring_log", "ingest_time", 6)
    current = {(r.model, r.window_start): (r.n, r.correct)
               for r in streams.stream_windowed_accuracy(spark, d, files_per_batch=1).collect()}
    from retinaspark.session import job_dir
    final = spark.read.parquet(f"{job_dir(spark, 'stream_windowed_accuracy', d)}/final_windows").collect()
    keys = [(r.model, r.window_start) for r in final]
    assert final and len(keys) == len(set(keys))
    for r in final:
        assert current[(r.model, r.window_start)] == (r.n, r.correct)


def test_image_scoring_survives_a_first_batch_without_valid_images(spark, scratch):
    src = f"{data_root()}/sf0.001"
    d = f"{scratch}/data"
    _arriving(src, d, "fundus_images", "path", 1)
    rows = pq.read_table(f"{src}/fundus_images.parquet")
    invalid = rows.filter([h < 0 for h in rows["image"].combine_chunks().field("height").to_pylist()])
    early = f"{d}/fundus_images.parquet/part-early.parquet"
    pq.write_table(invalid, early)
    os.utime(early, (1_600_000_000, 1_600_000_000))  # staged by the test to arrive first
    scored = streams.stream_score_new_images(spark, d, files_per_batch=1)
    assert scored.count() == rows.num_rows - invalid.num_rows
