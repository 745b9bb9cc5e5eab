"""Builders of small image listings and manifests, and comparison of results with SQL run by DuckDB.

Paths, ids, pixels and grades built here are made up for the tests.
"""

import math
import os

import duckdb
import numpy as np

IMAGE_SCHEMA = ("path string, image struct<origin:string, height:int, width:int, nChannels:int, "
                "mode:int, data:binary>")
MANIFEST_SCHEMA = "seq bigint, manifest string, file_name string, level string"


def image_row(path, h=2, w=2, c=3, fill=10):
    data = bytes(np.full(h * w * c, fill, np.uint8)) if h > 0 else b""
    return (path, (path.replace("file:/", "file:///"), h, w, c, {1: 0, 3: 16, 4: 24}.get(c, -1), data))


def images(spark, rows):
    return spark.createDataFrame(rows, IMAGE_SCHEMA)


def manifest(spark, rows):
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


TABLES = ["fundus_images", "grade_manifest", "folder_labels", "class_quotas", "extract_cursor",
          "image_features", "scoring_log", "archive_images"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "hour"):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def as_rows(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
