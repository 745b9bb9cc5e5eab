"""File sources and sinks: image folders, CSV manifests, PNG round trips."""

import os
import struct
import zlib

import numpy as np
from pyspark.sql import functions as F
from retinaspark.sources.images import read_image_folder
from retinaspark.sources.manifests import read_manifest_csv, read_labels
from retinaspark.sources.writers import encode_png, write_image_files, write_manifest

from helpers import images


def _png(path, pixels_rgb):
    h, w = pixels_rgb.shape[:2]
    ch = 1 if pixels_rgb.ndim == 2 else pixels_rgb.shape[2]
    bgr = pixels_rgb if ch == 1 else pixels_rgb[..., ::-1]
    with open(path, "wb") as f:
        f.write(encode_png(np.ascontiguousarray(bgr).tobytes(), h, w, ch))


def test_image_folder_decodes_colour_grey_and_keeps_invalid(spark, scratch):
    d = os.path.join(scratch, "imgs")
    os.makedirs(d)
    _png(os.path.join(d, "c.png"), np.full((2, 3, 3), (10, 20, 30), np.uint8))
    _png(os.path.join(d, "g x.png"), np.full((2, 2), 7, np.uint8))
    _png(os.path.join(d, "noext"), np.full((1, 1, 3), 5, np.uint8))
    # a non-image file among the images, made up for the test
    with open(os.path.join(d, "labels.csv"), "w") as f:
        f.write("image,level\nc,1\n")
    df = read_image_folder(spark, d)
    rows = {os.path.basename(r.path): r.image for r in df.collect()}
    assert rows["c.png"].nChannels == 3 and rows["c.png"].mode == 16
    assert bytes(rows["c.png"].data)[:3] == bytes([30, 20, 10])
    assert rows["g x.png"].nChannels == 1 and rows["g x.png"].origin.endswith("g%20x.png")
    assert rows["noext"].height == 1
    assert rows["labels.csv"].height == -1
    assert "labels.csv" not in {os.path.basename(r.path) for r in read_image_folder(spark, d, True).collect()}


def test_png_writer_round_trips_through_image_source(spark, scratch):
    data = bytes(np.arange(2 * 3 * 3, dtype=np.uint8))
    df = spark.createDataFrame([("file:/a/b/x.jpeg", "x", 2, 3, 3, data)],
                               "path string, name string, height int, width int, nChannels int, data binary")
    out = os.path.join(scratch, "out")
    written = write_image_files(df, out).collect()
    assert written[0].out_path.endswith("/a/b/x.png")
    back = read_image_folder(spark, out).first()
    assert bytes(back.image.data) == data


def test_manifest_csv_keeps_file_order_and_parses_leniently(spark, scratch):
    p = os.path.join(scratch, "m.csv")
    # made-up manifest lines, with a repeated header and unreadable grades on purpose
    lines = ["image,level"] + [f"{i}_left,{i % 5}" for i in range(200)] + ["image,level", "x , 2 ", "y,2.0"]
    with open(p, "w") as f:
        f.write("\n".join(lines) + "\n")
    m = read_manifest_csv(spark, p)
    rows = m.orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(len(rows)))
    assert rows[0].file_name == "0_left" and rows[-1].file_name == "y"
    typed = {r.seq: r for r in read_labels(m).collect()}
    assert typed[200].label is None and typed[201].image_id == "x" and typed[201].label == 2
    assert typed[202].label is None


def test_output_manifest_starts_with_its_header(spark, scratch):
    df = spark.createDataFrame([(i, "file:/d/m.csv", f"k{i}", i % 5) for i in range(30)],
                               "seq bigint, manifest string, image_id string, label int")
    out = os.path.join(scratch, "man")
    write_manifest(df.repartition(6), out)
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(out) for f in fs if f.startswith("part-"))
    text = [line for f in files for line in open(f).read().splitlines()]
    assert text == ["image,level"] + [f"k{i},{i % 5}" for i in range(30)]


def test_listing_and_byte_copy_of_selected_files(spark, scratch):
    from retinaspark.sources.images import list_image_files, read_files
    from retinaspark.sources.writers import copy_files
    d = os.path.join(scratch, "in")
    os.makedirs(d)
    blobs = {"10_left.jpeg": b"\xff\xd8made-up", "11_right.png": b"\x89PNGmade-up", "12_left": b"raw"}
    for name, blob in blobs.items():
        with open(os.path.join(d, name), "wb") as f:
            f.write(blob)
    listing = {r.image_id: r.length for r in list_image_files(spark, d).collect()}
    assert listing == {name.split(".")[0]: len(blob) for name, blob in blobs.items()}
    chosen = read_files(spark, d).where(F.col("image_id") != "12_left").withColumn("label", F.lit(2))
    out = os.path.join(scratch, "out")
    copied = copy_files(chosen, out).collect()
    assert len(copied) == 2
    for name in ("10_left.jpeg", "11_right.png"):
        assert open(f"{out}/2{d}/{name}", "rb").read() == blobs[name]


def test_copies_of_equal_names_from_two_folders_both_stay(spark, scratch):
    from retinaspark.sources.writers import copy_files
    df = spark.createDataFrame([("file:/a/x.jpeg", b"made-up 1", 0), ("file:/b/x.jpeg", b"made-up 2", 0)],
                               "path string, content binary, label int")
    copied = copy_files(df, f"file://{scratch}/out").collect()
    assert {open(r.out_path.removeprefix("file://"), "rb").read() for r in copied} == {b"made-up 1", b"made-up 2"}


def test_manifest_order_survives_many_splits(spark, scratch):
    p = os.path.join(scratch, "big.csv")
    n = 20000
    # made-up manifest lines; names encode their line number
    with open(p, "w") as f:
        f.write("image,level\n" + "".join(f"id{i:05d},{i % 5}\n" for i in range(n)))
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "16k")
    try:
        m = read_manifest_csv(spark, p)
        assert m.rdd.getNumPartitions() >= 1
        rows = m.orderBy("seq").select("seq", "file_name").collect()
    finally:
        spark.conf.set(key, old)
    assert [r.seq for r in rows] == list(range(n))
    assert [r.file_name for r in rows] == [f"id{i:05d}" for i in range(n)]


def test_manifest_names_with_quotes_survive_reading_and_writing(spark, scratch):
    source = os.path.join(scratch, "q.csv")
    # made-up names with the signs that CSV quotes
    with open(source, "w") as f:
        f.write('image,level\n"a ""b"".jpeg",2\n"c,d",1\n')
    names = ['a "b"', "c,d"]
    m = read_manifest_csv(spark, source)
    assert [r.image_id for r in read_labels(m).orderBy("seq").collect()] == names
    out = os.path.join(scratch, "out")
    write_manifest(read_labels(m), out)
    again = read_manifest_csv(spark, out, glob="part-*")
    assert sorted(r.image_id for r in read_labels(again).where("label is not null").collect()) == names
