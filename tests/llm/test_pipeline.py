"""What each stage of the corpus pipeline keeps, cuts and repeats. Texts, insults and labels are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that stages use for columns of their own.
CLASHING = {"row": "x", "component_id": "y", "version": "z", "position": "0.5", "_first": "w"}


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in texts], SCHEMA)


ODD = [(1, None, None), (2, "", "web"), (3, prose(3), "web"), (3, prose(3), "web"), (None, prose(4), None), (5, prose(5, 4000), "news")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of which every fourth is toxic, with their labels."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [(i, prose(1000 + i) + (" you snarfling fool" if i % 4 == 0 else ""), "web") for i in range(400)]
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def test_toxic_documents_go_and_others_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [r.doc_id for r in pipeline.drop_toxic(spark, docs, folder).collect()]
    assert sorted(kept) == [i for i in range(400) if i % 4]


def test_one_of_each_group_of_near_copies_stays(spark, folder):
    long = prose(7, 3000)
    texts = ODD + [(10, long, "web"), (9, long + " end", "news"), (11, long, "web"), (12, prose(8), "web")]
    kept = pipeline.drop_near_copies(spark, table(spark, texts), folder).collect()
    # texts without words are copies of each other
    assert sorted((r.doc_id is not None, r.doc_id) for r in kept) == [(False, None), (True, 1), (True, 3), (True, 5), (True, 9), (True, 12)]


def test_repeated_passages_are_cut_where_they_come_again(spark, folder):
    shared = prose(9, 60)
    texts = [(1, f"{prose(10)} {shared}", "web"), (2, f"{prose(11)} {shared} {prose(12)}", "web"), (3, shared, "web"), (4, None, "web"), (5, "", "web")]
    kept = {r.doc_id: r for r in pipeline.cut_repeats(spark, table(spark, texts), folder).collect()}
    assert set(kept) == {1, 2, 4, 5} and kept[1].text == texts[0][1] and kept[4].text is None
    assert shared[10:-10] not in kept[2].text and kept[2].text.startswith(prose(11)) and kept[2].text.endswith(prose(12))
    assert all(r.n_chars == len(r.text or "") for r in kept.values())


def test_small_sources_come_up_to_twice(spark, folder):
    texts = [(i, prose(i), "small" if i % 20 == 0 else "large") for i in range(600)]
    read = pipeline.mix_sources(spark, table(spark, texts), folder).groupBy("doc_id").agg(F.count("*").alias("n"), F.first("source").alias("source"))
    read = read.collect()
    assert len(read) == 600 and {r.n for r in read if r.source == "large"} == {1} and {r.n for r in read if r.source == "small"} <= {1, 2}
    assert sum(r.n for r in read if r.source == "small") > 50


def test_packing_places_every_piece(spark, folder):
    packed = pipeline.pack_sequences(spark, table(spark, ODD), folder).toPandas()
    assert len(packed[packed.doc_id == 3]) == 2 and packed.doc_id.isna().sum() == 1
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert list(rows.offset) == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 2048


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES[:-1]], ids=[n for n, _ in pipeline.STAGES[:-1]])
def test_stages_take_odd_rows_extra_columns_and_none(spark, folder, stage):
    docs = table(spark, ODD).select("*", *(F.lit(v).alias(c) for c, v in CLASHING.items()))
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = {(r.doc_id, r.text) for r in out.collect()}
    assert {(3, prose(3)), (None, prose(4)), (5, prose(5, 4000))} <= rows
    assert stage(spark, docs.limit(0), folder).count() == 0
