"""Worked cases for keys, parsing, joins, quotas, cursors, hashing and metrics on small built rows."""

from pyspark.sql import functions as F

from retinaspark.functions.hashing import seeded_hash
from retinaspark.functions.labels import parse_level
from retinaspark.functions.paths import class_folder, file_key, file_stem
from retinaspark.operators import labelling as L
from retinaspark.operators import sampling as S
from retinaspark.operators.metrics import classification_metrics, confusion_counts

from helpers import image_row, images, manifest

D = "file:/x/b"


def test_file_key_and_stem(spark):
    df = spark.createDataFrame([("d/10_left.jpeg",), ("d/a.b.jpeg",), ("d/noext",), ("d.x/y",),
                                ("d/35_left copy.jpeg",)], "p string")
    rows = df.select(file_key(F.col("p")), file_stem(F.col("p"))).collect()
    assert [tuple(r) for r in rows] == [("10_left", "10_left"), ("a", "a.b"), ("noext", "noext"),
                                        ("y", "y"), ("35_left copy", "35_left copy")]


def test_class_folder(spark):
    df = spark.createDataFrame([(".../set_b/train/tr3/x.jpeg",)], "p string")
    assert df.select(class_folder(F.col("p"))).first()[0] == "train/tr3"


def test_lenient_grade_parsing(spark):
    vals = [" 2 ", "01", "-1", "7", "2.0", "x", "", "level", None, "+3", "99999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "l string")
    got = [r[0] for r in df.select(parse_level(F.col("l"))).collect()]
    assert got == [2, 1, -1, 7, None, None, None, None, None, 3, None]


def test_seeded_hash_known_value(spark):
    v = spark.range(1).select(seeded_hash(4, F.lit("img_7"))).first()[0]
    assert round(v * 2 ** 32) == 1162642626


def _abc(spark):
    imgs = images(spark, [image_row(f"{D}/a.jpeg"), image_row(f"{D}/b.png"), image_row(f"{D}/c.jpeg")])
    man = manifest(spark, [(0, f"{D}/m.csv", "a", "0"), (1, f"{D}/m.csv", "a", "1"),
                           (2, f"{D}/m.csv", "b", "2"), (3, f"{D}/m.csv", "z", "3")])
    return imgs, man


def test_attach_labels_multiplies_repeated_keys(spark):
    imgs, man = _abc(spark)
    got = sorted((r.image_id, r.label) for r in L.attach_labels(imgs, man).collect())
    assert got == [("a", 0), ("a", 1), ("b", 2)]


def test_lookup_labels_first_line_and_missing(spark):
    imgs, man = _abc(spark)
    got = sorted((r.image_id, r.label) for r in L.lookup_labels(imgs, man).collect())
    assert got == [("a", 0), ("b", 2), ("c", None)]


def test_lookup_labels_strict_fails_on_unlabelled(spark):
    imgs, man = _abc(spark)
    import pytest
    with pytest.raises(Exception):
        L.lookup_labels(imgs, man, on_missing="error").collect()
    only_ab = imgs.where(~F.col("path").endswith("c.jpeg"))
    assert L.lookup_labels(only_ab, man, on_missing="error").count() == 2


def test_select_and_missing(spark):
    imgs, man = _abc(spark)
    assert sorted(r.image_id for r in L.select_images(imgs, man).collect()) == ["a", "b"]
    assert [r.image_id for r in L.missing_files(man, imgs).collect()] == ["z"]


def _quota_manifest(spark):
    rows = [(0, f"{D}/m.csv", "a", "0"), (1, f"{D}/m.csv", "b", "1"), (2, f"{D}/m.csv", "c", "0"),
            (3, f"{D}/m.csv", "d", "0"), (4, f"{D}/m.csv", "e", "1")]
    return manifest(spark, rows)


def test_class_quota_zero_negative_and_short(spark):
    man = _quota_manifest(spark)
    for q, expected in ((2, ["a", "c"]), (0, []), (-1, ["a", "c", "d"]), (9, ["a", "c", "d"])):
        quotas = spark.createDataFrame([(0, q), (1, 0)], "label int, quota int")
        got = [r.image_id for r in S.class_quota(man, quotas).orderBy("seq").collect()]
        assert got == expected


def test_resume_extraction_three_runs(spark):
    man = _quota_manifest(spark)
    quotas = spark.createDataFrame([(0, 2), (1, 0)], "label int, quota int")
    cursor = spark.createDataFrame([], "manifest string, label int, batch_id bigint, last_seq bigint, "
                                      "last_image_id string")
    seen = []
    for _ in range(3):
        batch = S.next_class_batch(man, cursor, quotas)
        seen.append([r.image_id for r in batch.orderBy("seq").collect()])
        cursor = cursor.unionByName(S.new_cursors(batch))
    assert seen == [["a", "c"], ["d"], []]
    last = cursor.orderBy(F.desc("batch_id")).first()
    assert (last.last_image_id, last.batch_id) == ("d", 2)


def test_two_batches_of_n_equal_one_of_2n(spark):
    man = _quota_manifest(spark)
    cursor0 = spark.createDataFrame([], "manifest string, label int, batch_id bigint, last_seq bigint, "
                                       "last_image_id string")
    q1 = spark.createDataFrame([(0, 1), (1, 1)], "label int, quota int")
    q2 = spark.createDataFrame([(0, 2), (1, 2)], "label int, quota int")
    b1 = S.next_class_batch(man, cursor0, q1)
    b2 = S.next_class_batch(man, cursor0.unionByName(S.new_cursors(b1)), q1)
    two = sorted(r.seq for r in b1.unionByName(b2).collect())
    one = sorted(r.seq for r in S.next_class_batch(man, cursor0, q2).collect())
    assert two == one


def test_unknown_cursor_fails(spark):
    import pytest
    man = _quota_manifest(spark)
    quotas = spark.createDataFrame([(0, 2)], "label int, quota int")
    cursor = spark.createDataFrame([(f"{D}/m.csv", 0, 1, 77, "zz")],
                                   "manifest string, label int, batch_id bigint, last_seq bigint, "
                                   "last_image_id string")
    with pytest.raises(Exception):
        S.next_class_batch(man, cursor, quotas).collect()


def test_metrics_worked_case(spark):
    pairs = [(0, 0.0), (0, 0.0), (0, 1.0), (1, 1.0), (1, 1.0), (1, 0.0), (2, 1.0), (2, 3.0)]
    df = spark.createDataFrame(pairs, "label int, prediction double")
    m = classification_metrics(df).first()
    assert m.n == 8 and abs(m.accuracy - 0.5) < 1e-12
    assert abs(m.weighted_precision - 0.4375) < 1e-12
    assert abs(m.weighted_recall - 0.5) < 1e-12
    assert abs(m.weighted_f1 - 0.464286) < 1e-6
    assert sum(r.n for r in confusion_counts(df).collect()) == 8


def test_metrics_agree_with_mllib_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    pairs = [(0, 0.0), (0, 2.0), (1, 1.0), (1, 1.0), (1, 0.0), (2, 1.0), (2, 2.0), (3, 3.0), (3, 0.0)]
    df = spark.createDataFrame([(float(a), b) for a, b in pairs], "label double, prediction double")
    m = classification_metrics(df).first()
    for metric, value in (("accuracy", m.accuracy), ("weightedPrecision", m.weighted_precision),
                          ("weightedRecall", m.weighted_recall), ("f1", m.weighted_f1)):
        ev = MulticlassClassificationEvaluator(metricName=metric)
        assert abs(ev.evaluate(df) - value) < 1e-9, metric


def test_strict_label_parsing_fails_and_lenient_gives_null(spark):
    import pytest
    from retinaspark.sources.manifests import parse_labels
    man = manifest(spark, [(0, f"{D}/m.csv", "a", " 2 "), (1, f"{D}/m.csv", "image", "level"),
                           (2, f"{D}/m.csv", "b", "2.0")])
    assert [r.label for r in parse_labels(man, strict=False).orderBy("seq").collect()] == [2, None, None]
    with pytest.raises(Exception):
        parse_labels(man, strict=True).collect()
    assert parse_labels(man.where("seq < 2"), strict=True).count() == 2


def test_array_helpers(spark):
    from retinaspark.functions.arrays import one_hot, scale_pixels, to_tensor
    from retinaspark.operators.images import flatten_pixels
    df = images(spark, [image_row(f"{D}/a.png", 1, 2, 3, 51)])
    flat = df.select(flatten_pixels(F.col("image")).alias("p")).first().p
    assert flat == [51] * 6
    r = spark.range(1).select(scale_pixels(F.array(F.lit(0), F.lit(255))).alias("s"),
                              one_hot(F.lit(3)).alias("o"),
                              to_tensor(F.array(*[F.lit(1.0)] * 4), (2, 2, 1)).alias("t")).first()
    assert r.s == [0.0, 1.0] and r.o == [0.0, 0.0, 0.0, 1.0, 0.0] and r.t.shape == [2, 2, 1]


def test_recipe_stage_equals_its_steps(spark):
    import numpy as np
    from retinaspark.functions import pixels as P
    from retinaspark.operators.models import ImageRecipe
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 5 * 7 * 3, dtype=np.uint8)
    df = spark.createDataFrame([("p", ("p", 5, 7, 3, 16, bytes(data)))],
                               "path string, image struct<origin:string, height:int, width:int, "
                               "nChannels:int, mode:int, data:binary>")
    out = ImageRecipe(size=8, steps=["grey", "sharpen", "clahe", "colour"]).transform(df).first().image
    a = data.reshape(5, 7, 3)
    expected = P.to_colour(P.clahe(P.sharpen(P.to_grey(P.resize_nearest(a, 8, 8)))))
    assert bytes(out.data) == expected.tobytes() and out.height == 8 and out.nChannels == 3


def test_dataframe_image_transforms(spark):
    import numpy as np
    from retinaspark.functions import pixels as P
    from retinaspark.operators import images as I
    rng = np.random.default_rng(5)
    data = rng.integers(0, 256, 6 * 4 * 3, dtype=np.uint8)
    df = spark.createDataFrame([("p", "k", ("p", 6, 4, 3, 16, bytes(data)))],
                               "path string, image_id string, image struct<origin:string, height:int, "
                               "width:int, nChannels:int, mode:int, data:binary>")
    a = data.reshape(6, 4, 3)
    g = I.to_grey(df, 5).first().image
    assert bytes(g.data) == P.to_grey(P.resize_nearest(a, 5, 5)).tobytes() and g.nChannels == 1
    aug = I.augment_copies(df, 3, rotation=0.0, shift=0.0, zoom=0.0).collect()
    assert [r.copy for r in aug] == [1, 2, 3]
    assert all(bytes(r.image.data) == bytes(data) for r in aug)  # zero ranges change nothing
    warped = I.augment_copies(df, 2, seed=1).collect()
    assert bytes(warped[0].image.data) != bytes(warped[1].image.data)


def test_manifest_conflicts_and_extraction_progress(spark, scratch):
    import os
    from retinaspark.plans import curation
    d = os.path.join(scratch, "tables")
    os.makedirs(d)
    m = f"{D}/m.csv"
    manifest(spark, [(0, m, "a", "1"), (1, m, "a", "2"), (2, m, "a", "1"), (3, m, "b", "0"),
                     (4, m, "b", "0"), (5, m, "c", "x"), (6, m, "c", "3")]).write.parquet(f"{d}/grade_manifest.parquet")
    spark.createDataFrame([(0, 1), (1, -1), (2, 0), (3, 5)], "label int, quota int").write.parquet(
        f"{d}/class_quotas.parquet")
    spark.createDataFrame([(m, 1, 1, 0, "a")], "manifest string, label int, batch_id bigint, last_seq bigint, "
                          "last_image_id string").write.parquet(f"{d}/extract_cursor.parquet")
    conflicts = curation.manifest_conflicts(spark, d).collect()
    assert [(r.image_id, r.lines, r.grades, r.first_label) for r in conflicts] == [("a", 3, [1, 2], 1)]
    prog = {r.label: r for r in curation.extraction_progress(spark, d).collect()}
    assert (prog[1].lines, prog[1].taken, prog[1].pending, prog[1].next_batch) == (2, 1, 1, 1)
    assert (prog[0].lines, prog[0].taken, prog[0].next_batch) == (2, 0, 1)
    assert prog[2].next_batch == 0 and prog[3].next_batch == 1


def test_conv_vector_with_supplied_weights(spark):
    import numpy as np
    from retinaspark.functions import pixels as P
    from retinaspark.operators.images import conv_vector
    rng = np.random.default_rng(2)
    data = rng.integers(0, 256, 8 * 8, dtype=np.uint8)
    df = spark.createDataFrame([("p", ("p", 8, 8, 1, 0, bytes(data)))],
                               "path string, image struct<origin:string, height:int, width:int, "
                               "nChannels:int, mode:int, data:binary>")
    w = (rng.normal(size=(3, 3, 1, 4)), np.zeros(4), rng.normal(size=(3, 3, 4, 4)), np.zeros(4))
    got = np.array(df.select(conv_vector(F.col("image"), 8, weights=w).alias("f")).first().f, np.float32)
    x = data.reshape(8, 8, 1).astype(np.float32) / np.float32(255)
    expected = P.conv_front(x, tuple(np.asarray(a, np.float32) for a in w))
    assert got.shape == (2 * 2 * 4,) and np.allclose(got, expected, atol=1e-5)


def test_zip_labels_pairs_by_position_and_drops_extras(spark):
    imgs = images(spark, [image_row(f"{D}/c.jpeg"), image_row(f"{D}/a.jpeg"), image_row(f"{D}/b.png"),
                          image_row(f"{D}/bad.jpeg", h=-1)])
    man = manifest(spark, [(5, f"{D}/m.csv", "x", "3"), (2, f"{D}/m.csv", "y", "bad"),
                           (1, f"{D}/m.csv", "z", "1")])
    got = [(r.position, r.path.rsplit("/", 1)[1], r.seq, r.label)
           for r in L.zip_labels(imgs, man).orderBy("position").collect()]
    assert got == [(1, "a.jpeg", 1, 1), (2, "b.png", 5, 3)]


def test_split_leakage_same_and_different_pixels(spark, scratch):
    import os
    from retinaspark.plans import curation
    d = os.path.join(scratch, "tables")
    os.makedirs(d)
    root = "file:/x/set_a"
    images(spark, [image_row(f"{root}/train/l0/1_left.jpeg", fill=9), image_row(f"{root}/test/tl0/1_left.jpeg", fill=9),
                   image_row(f"{root}/train/l1/2_left.jpeg", fill=9), image_row(f"{root}/test/tl1/2_left.png", fill=8),
                   image_row(f"{root}/train/l0/3_left.jpeg")]).write.parquet(f"{d}/fundus_images.parquet")
    spark.createDataFrame([("train/l0", 0, "train"), ("train/l1", 1, "train"), ("test/tl0", 0, "test"),
                           ("test/tl1", 1, "test")], "folder string, label int, split string").write.parquet(
        f"{d}/folder_labels.parquet")
    got = sorted((r.collection, r.image_id, r.train_paths, r.test_paths, r.same_pixels)
                 for r in curation.split_leakage_check(spark, d).collect())
    assert got == [(root, "1_left", 1, 1, True), (root, "2_left", 1, 1, False)]


def test_invalid_image_reasons(spark, scratch):
    import os
    from retinaspark.plans import curation
    d = os.path.join(scratch, "tables")
    os.makedirs(d)
    short = image_row(f"{D}/short.jpeg")
    short = (short[0], short[1][:5] + (short[1][5][:-1],))  # pixel bytes cut short on purpose
    images(spark, [image_row(f"{D}/ok.jpeg"), image_row(f"{D}/m.CSV", h=-1), image_row(f"{D}/broken.jpeg", h=-1),
                   short]).write.parquet(f"{d}/fundus_images.parquet")
    got = sorted((r.image_id, r.reason) for r in curation.invalid_image_report(spark, d).collect())
    assert got == [("broken", "undecodable"), ("m", "manifest"), ("short", "bad_size")]


def test_class_folders_match_exactly_and_copies_count_twice(spark):
    from retinaspark.sources.images import class_folder_images
    imgs = images(spark, [image_row("file:/x/s/train/l0/1_left.jpeg"), image_row("file:/x/s/Train/l0/2_left.jpeg"),
                          image_row("file:/x/s/test/tl0/1_left.jpeg"), image_row("file:/x/s/train/l0/bad.jpeg", h=-1)])
    fl = spark.createDataFrame([("train/l0", 0, "train"), ("test/tl0", 0, "test")],
                               "folder string, label int, split string")
    got = sorted((r.image_id, r.split) for r in class_folder_images(imgs, fl).collect())
    assert got == [("1_left", "test"), ("1_left", "train")]


def test_repeated_lines_numbered_and_paths_from_trimmed_keys(spark, scratch):
    import os
    from retinaspark.plans import curation
    d = os.path.join(scratch, "tables")
    os.makedirs(d)
    m = "file:/x/b/m.csv"
    manifest(spark, [(0, m, "a", "1"), (1, m, "a", "1"), (2, m, " b.jpeg ", "1"), (3, m, None, "1"),
                     (4, m, "c", "2")]).write.parquet(f"{d}/grade_manifest.parquet")
    rn = sorted((r.seq, r.rn) for r in curation.number_within(spark, d).collect())
    assert rn == [(0, 1), (1, 2), (2, 3), (4, 1)]
    paths = dict((r.seq, r.path) for r in curation.image_path(spark, d).collect())
    assert paths == {0: "file:/x/b/a.jpeg", 1: "file:/x/b/a.jpeg", 2: "file:/x/b/b.jpeg", 4: "file:/x/b/c.jpeg"}
    assert [r.seq for r in curation.take_first(spark, d, n=3).collect()] == [0, 1, 2]


def test_control_image_mode_ties_to_smallest_and_copies_count_once(spark, scratch):
    import datetime as dt
    import os
    from retinaspark.plans import score_reports
    d = os.path.join(scratch, "tables")
    os.makedirs(d)
    t = dt.datetime(2026, 1, 5, 10, tzinfo=dt.timezone.utc)
    ctrl = "ctrl_000001_left"
    rows = [(1, "m", "live", ctrl, None, 3.0), (2, "m", "live", ctrl, None, 2.0), (3, "m", "test", ctrl, 2, 3.0),
            (4, "m", "live", ctrl, None, 2.0), (4, "m", "live", ctrl, None, 2.0), (5, "m", "live", "other", None, 0.0)]
    schema = ("score_id bigint, model string, split string, image_id string, label int, prediction double, "
              "raw_scores array<double>, probability array<double>, event_time timestamp, ingest_time timestamp")
    spark.createDataFrame([r + (None, None, t, t) for r in rows], schema).write.parquet(f"{d}/scoring_log.parquet")
    r = score_reports.control_image_stability(spark, d).first()
    assert (r.n, r.distinct_predictions, r.modal_prediction, r.agreement) == (4, 2, 2.0, 0.5)


def test_lookup_skips_unusable_lines_and_other_folders(spark):
    imgs = images(spark, [image_row(f"{D}/a.jpeg"), image_row("file:/x/other/a.jpeg")])
    man = manifest(spark, [(0, f"{D}/m.csv", "a", "x"), (1, f"{D}/m.csv", "a", "7"), (2, f"{D}/m.csv", "a.png ", "02"),
                           (3, f"{D}/m.csv", "a", "1")])
    got = [(r.path, r.label, r.seq) for r in L.lookup_labels(imgs, man).collect()]
    assert got == [(f"{D}/a.jpeg", 2, 2)]
