"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from . import combining, filter_audit, mixing, nearest, packing, repeats, sharding, simhash, spelling, token_counts, token_files, topk, toxicity
from .tokenizing import tokenizer_file
from .workspace import Workspace


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to binary files and report what the files hold.

    Returns doc_id, start, n_tokens and ids_crc32, all read back from the files.
    """
    folder = f"{Workspace(spark, 'ids').folder}/ids"
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), folder,
                                          tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(files)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 ids.

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                  end_id=0, capacity=2048)


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return topk.highest_products(vectors, F.col("vec_id") % 100 == 0, k=10, scale=1024)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, the ten nearest others."""
    return nearest.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), limit=4096)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of equal row count, equal texts together."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=40)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the sources' shares until the smallest is read twice.

    Returns a row per document and reading: doc_id, source, n_tokens, reading, position.
    """
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.mix(docs.select("doc_id", "source", "text"), mixing.estimated_tokens(), seed=1, max_readings=2.0)
    return mixed.select("row.doc_id", "row.source", "n_tokens", "reading", "position")


def held_out() -> Column:
    """A fifth of the documents, by checksum of their number, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5).
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), lexicon).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by SimHash fingerprints of three-word shingles at most two bits apart."""
    return simhash.near_copies(read_table(spark, data_dir, "documents"), shingle=3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier in the corpus.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256.
    """
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, alone and together, in all 120 orders."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words one letter apart, each with the far more frequent word that it probably stands for.

    One in 31 pairs of document and word loses a letter first, so that the result shows how
    well misspelled words find back.
    """
    words = spelling.count_words(read_table(spark, data_dir, "documents"), misspell_every=31)
    return spelling.group_variants(words)


def combined_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 ids without padding.

    Returns per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    """
    return combining.pack_combined(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                   end_id=0, capacity=1024)
