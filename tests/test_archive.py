"""Merging archives, finding renamed copies, repeated extraction and manifests in several part files.

Paths, pixels and grades are made up for the tests.
"""

import glob
import os

import numpy as np

from retinaspark.operators.pictures import archive_status
from retinaspark.plans import archive, curation, training
from retinaspark.session import job_dir
from retinaspark.sources.writers import write_manifest

from helpers import as_rows, data_root, duck, image_row, images


def test_status_of_every_archive_file(spark):
    held = images(spark, [image_row("file:/c/a.png", fill=1), image_row("file:/c/bad.png", h=-1)])
    old = images(spark, [
        image_row("file:/o/train/l2/x.y.png", fill=1),           # the same pixels under another name
        image_row("file:/o/1.png", fill=7), image_row("file:/o/2.png", fill=7), image_row("file:/o/3.png", fill=7),
        image_row("file:/o/4.png", h=4, w=1, fill=7),            # equal bytes in another shape
        image_row("file:/o/5.png", h=-1),
        ("file:/o/6.png", ("o", 2, 2, 3, 16, bytes(11))),        # one byte short
        ("file:/o/7.png", ("o", 60_000, 60_000, 3, 16, bytes(11)))])  # a size beyond 32-bit numbers
    folders = spark.createDataFrame([("train/l2", 2, "train")], "folder string, label int, split string")
    got = {r.path: (r.image_id, r.label, r.status) for r in archive_status(held, old, folders).collect()}
    assert got == {
        "file:/o/train/l2/x.y.png": ("x", 2, "held"), "file:/o/1.png": ("1", None, "new"),
        "file:/o/2.png": ("2", None, "repeat"), "file:/o/3.png": ("3", None, "repeat"),
        "file:/o/4.png": ("4", None, "new"), "file:/o/5.png": ("5", None, "invalid"), "file:/o/6.png": ("6", None, "invalid"),
        "file:/o/7.png": ("7", None, "invalid")}


def test_merging_again_adds_nothing(spark):
    d = f"{data_root()}/odd"
    status = archive.merge_archive(spark, d)
    merged = spark.read.parquet(f"{job_dir(spark, 'merge_archive', d)}/collection")
    before = spark.read.parquet(f"{d}/fundus_images.parquet").count()
    assert merged.count() == before + status.where("status = 'new'").count()
    again = archive_status(merged, spark.read.parquet(f"{d}/archive_images.parquet"),
                           spark.read.parquet(f"{d}/folder_labels.parquet"))
    assert again.where("status = 'new'").count() == 0


def test_one_header_over_several_part_files(spark, scratch):
    rows = [(k, m, f"{k}, left" if k == 5 else f"{k}_left", k % 5) for k in range(400) for m in ("file:/a b.csv", "file:/a_b.csv")]
    df = spark.createDataFrame(rows, "seq bigint, manifest string, image_id string, label int").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_manifest(df, f"{scratch}/m")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folders = glob.glob(f"{scratch}/m/source=*")
    assert len(folders) == 2
    for folder in folders:
        parts = sorted(glob.glob(f"{folder}/part-*"))
        assert len(parts) > 1
        lines = [line for p in parts for line in open(p).read().splitlines()]
        expected = [f'"{k}, left",{k % 5}' if k == 5 else f"{k}_left,{k % 5}" for k in range(400)]
        assert lines == ["image,level"] + expected


def test_extraction_in_runs_equals_one_run(spark):
    d = f"{data_root()}/sf0.1"
    at_once = as_rows(curation.extract_until_exhausted(spark, d).collect())
    assert as_rows(curation.extract_until_exhausted(spark, d, batches=2).collect()) == at_once
    base = job_dir(spark, "extract_until_exhausted", d)
    assert os.path.isdir(f"{base}/cursors/run=2".replace("file:", ""))
    taken = {}
    for seq, manifest, label, *_ in at_once:
        taken[manifest, label] = max(seq, taken.get((manifest, label), -1))
    last = {(r.manifest, r.label): r.last_seq for r in spark.read.parquet(f"{base}/final_cursors").collect()}
    assert {pair: last[pair] for pair in taken} == taken


def test_screening_by_a_plain_model(spark):
    """Naive Bayes written out with NumPy over the stored feature rows."""
    d = f"{data_root()}/sf0.1"
    h = "(CAST('0x' || substr(md5('0:' || p), 1, 8) AS BIGINT) / 4294967296.0)"
    rows = training.feature_table(spark, d).toPandas()
    rows["p"] = rows.image_id.str.replace(r"_[^_]*$", "", regex=True)
    con = duck(d)
    draw = {p: con.execute(f"SELECT {h} FROM (SELECT ? AS p)", [p]).fetchone()[0] for p in rows.p.unique()}
    x, y = np.stack(rows.features).astype(float), (rows.label > 0).to_numpy().astype(int)
    train = rows.p.map(draw).to_numpy() < 0.6
    score = []
    for c in (0, 1):
        s = x[train & (y == c)].sum(axis=0)
        score.append(np.log(((y[train] == c).sum() + 1) / (train.sum() + 2)) + x @ np.log((s + 1) / (s.sum() + 32)))
    rows["y"], rows["hit"] = y, (score[1] > score[0]).astype(int)
    expected = rows[~train].groupby("p").agg(n=("hit", "size"), k=("hit", "sum"), label=("y", "max"), pred=("hit", "max"))
    got = training.screen_patients(spark, d).collect()
    assert as_rows(got) == as_rows(expected.reset_index().itertuples(index=False, name=None))


def test_retraining_adds_the_archive(spark):
    got = {r.model: r for r in training.retrain_folder_model(spark, f"{data_root()}/sf0.1").collect()}
    assert got["retrained"].n_train > got["saved"].n_train > 0
    assert got["saved"].n_test == got["retrained"].n_test > 0
    assert all(abs(r.accuracy + r.error - 1) < 1e-12 and r.accuracy > 0.5 for r in got.values())
