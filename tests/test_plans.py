"""Physical plans: relational jobs stay in the JVM, recipes make one Python pass, filters reach the scan."""

import pytest

from retinaspark.plans import curation, score_reports

from helpers import data_root

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [score_reports.model_metrics, score_reports.control_image_stability,
                                 curation.attach_labels, curation.lookup_labels, curation.class_counts,
                                 curation.zip_labels])
def test_relational_jobs_have_no_python(spark, job):
    plan = _plan(job(spark, f"{data_root()}/sf0.01"))
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_recipe_is_one_python_pass(spark):
    d = f"{data_root()}/sf0.01"
    from pyspark.sql import functions as F
    from retinaspark.operators.images import RECIPES, recipe
    df = spark.read.parquet(f"{d}/fundus_images.parquet").where(F.col("image.height") > 0).select(
        "path", recipe(F.col("image"), **RECIPES["equalized"]).alias("o"))
    assert _plan(df).count("ArrowEvalPython") == 1


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(score_reports.control_image_stability(spark, f"{data_root()}/sf0.01"))
    assert "PushedFilters: [IsNotNull(image_id), EqualTo(image_id,ctrl_000001_left)" in plan
    assert "ReadSchema: struct<score_id:bigint,model:string,image_id:string,prediction:double,event_time" in plan
    size_plan = _plan(curation.dataset_size(spark, f"{data_root()}/sf0.01"))
    assert "ReadSchema: struct<path:string,image:struct<height:int>>" in size_plan
