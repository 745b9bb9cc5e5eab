"""Jobs whose results hold far more bytes than their images. All pixels are made up for the tests."""

import glob
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retinaspark.functions import pixels as P
from retinaspark.operators import images as I
from retinaspark.sources.writers import encode_png

from helpers import images


def most_rows_at_once(df):
    """The most rows that a task holds decoded while it reads ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.parquet.columnarReaderBatchSize"))


def test_large_images_reach_python_few_at_a_time(spark, scratch):
    photo = F.expr("cast(repeat('x', 6000000) as binary)").alias("data")
    spark.range(0, 24, 1, 1).select("id", photo).write.parquet(f"{scratch}/photos")
    rows_in_batch = F.arrow_udf(lambda data: pa.array([len(data)] * len(data), pa.int32()), "int")
    for session, most in [(I.small_batches(spark, 64), 6), (I.small_batches(spark, 2), 2)]:
        seen = session.read.parquet(f"{scratch}/photos").select(rows_in_batch("data").alias("n"))
        assert 1 < seen.agg(F.max("n")).first()[0] <= most


def test_images_travel_with_no_more_bytes_than_they_have(spark):
    rng = np.random.default_rng(1)
    for h, w in [(3, 5), (30, 5), (30, 41), (9, 64)]:
        data = rng.integers(0, 256, h * w * 3, np.uint8).tobytes()
        df = images(spark, [("p", ("p", h, w, 3, 16, data))])
        small = df.select(I.shrink(df.image, 10).alias("image"))
        sent = small.first().image
        assert (sent.height, sent.width) == (min(h, 10), min(w, 10))
        expected = P.resize_nearest(P.as_array(data, h, w, 3), 10, 10).tobytes()
        assert bytes(small.select(I.recipe(small.image, 10, ()).alias("o")).first().o.data) == expected


def test_files_of_enlarged_images_are_small():
    rows = np.repeat(np.random.default_rng(2).integers(0, 256, (20, 600), np.uint8), 10, axis=0)
    assert len(encode_png(rows.tobytes(), 200, 200, 3)) < 14_000  # 12,000 different bytes
