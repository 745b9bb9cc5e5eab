"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it left and works on all of
them. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retinaspark.llm import mixing, packing, repeats, simhash, toxicity
from retinaspark.llm.queries import held_out
from retinaspark.llm.tokenizing import tokenizer_file
from retinaspark.llm.workspace import Workspace
from retinaspark.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the lexicon learned from the labels doesn't call toxic."""
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return docs.where(toxicity.toxicity(F.col("text"), lexicon) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by their fingerprints, the one with the smallest doc_id; of repeated rows, one."""
    first = simhash.near_copies(docs, shingle=3).where("doc_id <=> component_id").select(F.col("doc_id").alias("first")).distinct()
    rows = docs.distinct().select(F.struct("*").alias("row"))  # apart from any column of that name
    return rows.join(first, F.col("row.doc_id").eqNullSafe(F.col("first")), "left_semi").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand earlier; one of which nothing is left goes."""
    cut = repeats.remove_repeats(docs).where("n_removed = 0 or octet_length(kept) > 0")
    text = F.when(F.col("n_removed") > 0, repeats.as_text("kept")).otherwise(F.col("row.text"))
    cut = cut.select("row", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text"), F.lit(0)).cast("long")}
    return cut.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice."""
    return mixing.mix(docs, mixing.estimated_tokens(), seed=1, max_readings=2.0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 token ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, storing what each returns."""
    docs = read_table(spark, data_dir, "documents")
    work = Workspace(spark, "pipeline")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir))
    return docs
