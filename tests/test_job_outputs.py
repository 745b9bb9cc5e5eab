"""Jobs leave the tables and files they promise: clean and quarantine tables, output manifests,
copied images, missing-file lists, extraction batches and cursors, partitioned image tables."""

import os

from pyspark.sql import functions as F

from retinaspark.plans import curation
from retinaspark.session import job_dir

from helpers import data_root


def _d():
    return f"{data_root()}/odd"


def test_validation_writes_clean_and_quarantine(spark):
    d = _d()
    out = curation.validate_manifest(spark, d)
    base = job_dir(spark, "validate_manifest", d)
    clean = spark.read.parquet(f"{base}/clean")
    quarantine = spark.read.parquet(f"{base}/quarantine")
    assert clean.where(F.col("status") != "ok").count() == 0
    assert quarantine.where(F.col("status") == "ok").count() == 0
    assert clean.count() + quarantine.count() == out.count()
    assert sorted(r.seq for r in clean.unionByName(quarantine).collect()) == sorted(r.seq for r in out.collect())


def test_extraction_writes_manifest_missing_list_and_copies(spark):
    d = _d()
    out = curation.extract_class_subset(spark, d).collect()
    base = job_dir(spark, "extract_class_subset", d)
    written = []
    for folder, _, files in os.walk(base.replace("file:", "") + "/manifest"):
        lines = [line for f in sorted(files) if f.startswith("part-")
                 for line in open(os.path.join(folder, f)).read().splitlines()]
        assert lines.count("image,level") == (1 if lines else 0) and lines[:1] in ([], ["image,level"])
        written += lines[1:]
    assert sorted(written) == sorted(f"{r.image_id},{r.label}" for r in out)
    missing = spark.read.parquet(f"{base}/missing").collect()
    assert sorted(r.seq for r in missing) == sorted(r.seq for r in out if not r.found)
    copies = spark.read.parquet(f"{base}/images")
    found = {(r.image_id, r.label) for r in out if r.found}
    copied = {(r.path.rsplit("/", 1)[1].split(".")[0], r.label) for r in copies.collect()}
    assert copied == found


def test_resume_writes_batches_and_cursors(spark):
    d = _d()
    batch = curation.resume_class_extraction(spark, d).collect()
    base = job_dir(spark, "resume_class_extraction", d)
    stored = spark.read.parquet(f"{base}/batches").collect()
    assert sorted(r.seq for r in stored) == sorted(r.seq for r in batch)
    cursors = spark.read.parquet(f"{base}/cursor_updates").collect()
    last = {}
    for r in batch:
        k = (r.manifest, r.label, r.batch_id)
        if k not in last or r.seq > last[k][0]:
            last[k] = (r.seq, r.image_id)
    assert {(c.manifest, c.label, c.batch_id): (c.last_seq, c.last_image_id) for c in cursors} == last
    again = curation.resume_class_extraction(spark, d).collect()  # a rerun replaces its batch
    assert sorted(r.seq for r in again) == sorted(r.seq for r in batch)
    assert spark.read.parquet(f"{base}/batches").count() == len(batch)


def test_image_table_is_partitioned_and_rerun_replaces(spark):
    d = _d()
    first = curation.write_images(spark, d).count()
    second = curation.write_images(spark, d).count()
    base = job_dir(spark, "write_images", d).replace("file:", "") + "/images"
    assert first == second
    assert any(n.startswith("split=") for n in os.listdir(base))
    split_dir = [n for n in os.listdir(base) if n.startswith("split=")][0]
    assert any(n.startswith("label=") for n in os.listdir(os.path.join(base, split_dir)))
