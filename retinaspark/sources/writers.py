"""Sinks: tables, CSV manifests and per-image files.

Table writes go through Spark's committers, so a retried task never leaves a
partial file. Per-image files are written by executors to a temporary name
and renamed, so a retried task overwrites rather than duplicates.
"""

from __future__ import annotations

import re
import struct
import zlib
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .filesystem import write_file


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists",
                dynamic: bool = False) -> None:
    """Write Parquet. An existing table is replaced only with ``mode='overwrite'``;
    ``dynamic`` then replaces only the partitions present in ``df``."""
    w = df.write.mode(mode)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_manifest(df: DataFrame, path: str, group: str = "manifest", mode: str = "errorifexists") -> None:
    """Write an output manifest (``image,level`` CSV) per ``group``, one folder each.

    Rows are range-partitioned on (group, seq) and sorted, so a large group is
    written by many tasks. Read in name order, the part files of a folder give
    the header line once and then the lines in file order.
    """
    as_typed = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    lines = df.select(F.col(group).alias("source"), "seq", F.to_csv(F.struct("image_id", "label"), as_typed).alias("value"))
    header = lines.select("source").distinct().select(
        "source", F.lit(None).cast("bigint").alias("seq"), F.lit("image,level").alias("value"))  # null sorts first
    out = lines.unionByName(header).repartitionByRange("source", "seq").sortWithinPartitions("source", "seq")
    out.drop("seq").write.mode(mode).partitionBy("source").text(path)


def copy_images(images: DataFrame, path: str, partition_by: Sequence[str] = ("label",),
                mode: str = "errorifexists") -> None:
    """Copy image rows byte for byte into a table with one folder per ``partition_by`` value."""
    images.write.mode(mode).partitionBy(*partition_by).parquet(path)


def _png_chunk(tag: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + tag + body + struct.pack(">I", zlib.crc32(tag + body) & 0xFFFFFFFF)


def encode_png(data: bytes, height: int, width: int, channels: int) -> bytes:
    """Lossless PNG of interleaved B,G,R(,A) or grey bytes.

    Each row is stored as its difference from the row above (filter 2), which packs faster.
    """
    px = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    if channels >= 3:
        px = px[..., [2, 1, 0, 3][:channels]]
    colour = {1: 0, 3: 2, 4: 6}[channels]
    rows = px.reshape(height, width * channels)
    raw = np.full((height, 1 + width * channels), 2, np.uint8)
    raw[0, 1:] = rows[0]
    np.subtract(rows[1:], rows[:-1], out=raw[1:, 1:])
    head = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + _png_chunk(b"IHDR", head)
            + _png_chunk(b"IDAT", zlib.compress(raw, 3)) + _png_chunk(b"IEND", b""))


def _folder_of(path: str) -> str:
    """A source file's folder as a relative path, without scheme and leading slashes."""
    return re.sub("^[a-z0-9]+:/*", "", path).strip("/").rpartition("/")[0]


def write_image_files(df: DataFrame, out_dir: str) -> DataFrame:
    """Write one PNG per row to ``out_dir``/<relative folder>/<name>.png; return (path, out_path, n_bytes).

    ``df`` needs path, name, height, width, nChannels and data. The input's
    folder is mirrored below ``out_dir``, so equal names in different folders do
    not collide; names must differ within a folder. ``out_dir`` may lie on any
    storage that executors reach, such as HDFS, S3 or a mounted disk.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            outs, sizes = [], []
            for p, name, h, w, c, data in zip(b["path"], b["name"], b["height"], b["width"],
                                             b["nChannels"], b["data"]):
                blob = encode_png(bytes(data), int(h), int(w), int(c))
                outs.append(f"{out_dir}/{_folder_of(p)}/{name}.png")
                write_file(outs[-1], blob)
                sizes.append(len(blob))
            yield pd.DataFrame({"path": b["path"], "out_path": outs, "n_bytes": sizes})

    ship_package(df.sparkSession)
    return df.select("path", "name", "height", "width", "nChannels", "data").mapInPandas(
        write, "path string, out_path string, n_bytes bigint")


def copy_files(df: DataFrame, out_dir: str, group: str = "label") -> DataFrame:
    """Copy raw files to ``out_dir``/<group value>/<relative folder>/<base name>; return (path, out_path, n_bytes).

    ``df`` needs path, content (e.g. from ``images.read_files``) and ``group``.
    The source folder is mirrored, so equal names from two folders both stay.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            outs = [f"{out_dir}/{g}/{_folder_of(p)}/{p.rpartition('/')[2]}" for p, g in zip(b["path"], b[group])]
            for target, content in zip(outs, b["content"]):
                write_file(target, bytes(content))
            yield pd.DataFrame({"path": b["path"], "out_path": outs, "n_bytes": b["content"].map(len)})

    ship_package(df.sparkSession)
    return df.select("path", "content", group).mapInPandas(write, "path string, out_path string, n_bytes bigint")
