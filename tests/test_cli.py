"""Command line: every registered job is listed and a job runs end to end into an output table."""

import inspect

from retinaspark.__main__ import main
from retinaspark.jobs import JOBS

from helpers import data_root


def test_registry_holds_jobs_of_spark_and_data_dir():
    assert len(JOBS) >= 60
    for name, fn in JOBS.items():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"], name


def test_list_and_run(spark, scratch, capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(JOBS)
    out = f"{scratch}/size"
    assert main(["run", "dataset_size", f"{data_root()}/sf0.01", "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.files >= row.valid_images >= row.distinct_ids > 0
    assert main(["run", "no_such_job", "x"]) == 2
