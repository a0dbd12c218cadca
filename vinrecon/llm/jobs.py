"""Corpus jobs over the stored tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrecon.llm import byte_bpe, chunk_dedup, packing, sentence_pieces, sharding, simhash, substring_dedup, toxicity, whitening

#: Public rank files in the folder that TOKENIZER_DIR names.
MANY_LANGUAGES, ENGLISH = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"
#: SentencePiece model in the same folder.
PIECES = "piece_bpe_32k.model"


def ranks_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return simhash.near_duplicates(docs).withColumnRenamed("id", "doc_id")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which row of it stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (chunk_dedup.duplicate_groups(docs).drop("row_id").withColumnRenamed("id", "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that has not seen a third of the labels.

    ``held_out`` marks the documents whose labels are kept for measuring it.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    model = toxicity.trained(toxicity.labelled_words(docs, labels))
    return (toxicity.scored(docs, model).withColumnRenamed("id", "doc_id")
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and decoded text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = ranks_file(MANY_LANGUAGES)
    return byte_bpe.decoded(byte_bpe.encoded(docs, path), path).select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document in SentencePiece ids and decode it again: token count and digests of both."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = ranks_file(PIECES)
    return sentence_pieces.decoded(sentence_pieces.encoded(docs, path), path).select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document, or piece of a long one, in training sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return packing.packed(docs, ranks_file(ENGLISH)).withColumnRenamed("id", "doc_id")


def shard_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, by extendible hashing, with at most 128 MB of text each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return sharding.sharded(docs).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return substring_dedup.without_repeats(docs).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four strongest components of the distinct ones, each scaled to unit variance."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return whitening.whitened(embeddings).withColumnRenamed("id", "vec_id")
