"""Prepare a corpus for training: filter, deduplicate and pack the documents table.

Each stage takes (spark, docs, sf_dir), works on all rows its predecessor kept
and returns the columns of documents; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinrecon.llm import chunk_dedup, packing, simhash, substring_dedup, toxicity
from vinrecon.llm.jobs import ENGLISH, ranks_file
from vinrecon.llm.scratch import keep_rows, numbered, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model trained on the labels does not call toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.trained(toxicity.labelled_words(docs, labels)))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return keep_rows(docs, chunk_dedup.duplicate_groups(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = simhash.near_duplicates(numbered(docs.select("text")), id_column="row_id")
    return keep_rows(docs, groups.where("id = component_id").select(F.col("id").alias("row_id")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; other texts stay as they are."""
    found = substring_dedup.without_repeats(docs, one_line=False).select(
        F.col("row_id").alias("_row"), "n_removed", "kept_text")
    others = numbered(docs.drop("text").select(F.struct("*").alias("_doc")), "_row")
    new = {"text": F.col("kept_text"),
           "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text").cast("long")).otherwise(F.col("_doc.n_chars"))}
    return others.join(found, "_row").select(*[new.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 1024 tokens."""
    return packing.packed(docs, ranks_file(ENGLISH)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
