"""Properties: ranking equals a single-task row_number; splits are disjoint, complete and stable."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from retinaspark.operators import sampling as S
from retinaspark.operators.ranking import rank_rows


def test_rank_rows_equals_row_number_with_a_hot_group(spark):
    # one group holds most rows, as a hot key would
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 13).cast("string")).alias("g"),
        (F.col("id") * 7919 % 3001).alias("o"), "id")
    fast = rank_rows(df, ["g"], ["o", "id"], "r", num_partitions=7)
    brute = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("o", "id")))
    assert sorted(fast.select("id", "r").collect()) == sorted(brute.select("id", "r").collect())


def test_rank_rows_without_groups(spark):
    df = spark.range(0, 500).select((F.col("id") * 37 % 501).alias("o"), "id")
    fast = rank_rows(df, [], ["o", "id"], "r", num_partitions=5)
    assert sorted(r.r for r in fast.collect()) == list(range(1, 501))
    first = fast.orderBy("r").first()
    assert first.o == df.agg(F.min("o")).first()[0]


def test_split_is_disjoint_complete_and_partition_independent(spark):
    df = spark.range(0, 400).select(F.concat(F.lit("img_"), F.col("id")).alias("image_id"),
                                    (F.col("id") % 5).alias("label"))
    a = S.split_per_class(df.repartition(3), 0.6, seed=0).select("image_id", "split")
    b = S.split_per_class(df.repartition(11), 0.6, seed=0).select("image_id", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == 400 and a.select("image_id").distinct().count() == 400
    share = a.where("split = 'train'").count() / 400
    assert 0.5 < share < 0.7


def test_holdout_exact_size_and_stable(spark):
    df = spark.range(0, 101).select(F.concat(F.lit("img_"), F.col("id")).alias("image_id"),
                                    F.col("id").cast("string").alias("path"))
    h1 = S.holdout_split(df.repartition(4), 0.2, seed=4)
    h2 = S.holdout_split(df.repartition(9), 0.2, seed=4)
    assert h1.where("split = 'test'").count() == 21
    assert sorted(h1.collect()) == sorted(h2.collect())


def test_epoch_batches_are_full_and_reshuffled(spark):
    df = spark.range(0, 50).select(F.concat(F.lit("img_"), F.col("id")).alias("image_id"),
                                   F.col("id").cast("string").alias("path"))
    b = S.epoch_batches(df, 8, 3)
    per = b.groupBy("epoch", "batch").count().collect()
    assert len(per) == 3 * 6 and all(r["count"] == 8 for r in per)
    e0 = [r.image_id for r in b.where("epoch = 0").orderBy("batch", "image_id").collect()]
    e1 = [r.image_id for r in b.where("epoch = 1").orderBy("batch", "image_id").collect()]
    assert e0 != e1


def test_rank_rows_with_null_groups(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2), ("a", 1), (None, 2)], "g string, o int")
    got = [(r.g, r.o, r.r) for r in rank_rows(df, ["g"], ["o"], "r", num_partitions=3).collect()]
    assert sorted(got, key=repr) == sorted([(None, 1, 1), (None, 2, 2), (None, 3, 3), ("a", 1, 1), ("a", 2, 2)],
                                           key=repr)


def _python_level(s):
    # the rule in plain Python: trimmed, optional sign, digits only, fits an int
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    body = t[1:] if t[:1] in "+-" else t
    if not body or not body.isascii() or not body.isdigit():
        return None
    v = int(t)
    return v if -2 ** 31 <= v < 2 ** 31 else None


def test_grade_parsing_matches_the_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from retinaspark.functions.labels import parse_level

    words = st.sampled_from(["level", "2.0", "07", " 3 ", "-1", "+4", "99999999999", ""])
    texts = st.lists(st.one_of(st.none(), words, st.text("0123456789+-. xX\t", max_size=6)),
                     min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None)
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "l string")
        got = [r[0] for r in df.select(parse_level(F.col("l"))).collect()]
        assert got == [_python_level(v) for v in values]

    check()
