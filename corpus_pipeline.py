"""Preparation of a training corpus: documents in, placed and weighted documents out.

The stages, in order: drop texts of no language, keep one document of each
group of near copies, drop documents with benchmark passages, repeat or leave
out documents to reach the wanted mixture, and deal the rest into shards.
Each stage is written as Parquet in the shared work folder and read by the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm import decontamination, language_id, mixing, ngram_join, sharding
from holdwise.sources.tables import saved
from holdwise.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language and fill in a language that is missing."""
    found = language_id.identify(docs, language_id.train(docs)).where(F.col("lang_pred") != language_id.UNDETERMINED)
    columns = [F.coalesce("document.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"document.`{c}`") for c in docs.columns]
    return found.select(*columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    classes = ngram_join.similar_documents(docs)
    kept = classes.where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    flagged = decontamination.flag_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return flagged.where(F.size("leaks") == 0).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the domains have their shares of the tokens."""
    labels = mixing.label_domains(read_table(spark, data_dir, "labels"))
    copies = mixing.mix(docs, labels, mixing.WEIGHTS).where("copies > 0").select("doc_id", "copies")
    repeated = copies.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
    return docs.join(repeated, "doc_id").select(*docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document; equal texts share one and the shards have nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumn("text_hash", F.xxhash64(text)).withColumn("text_bytes", F.octet_length(text) + 1)
    group = ["text_hash", "text_bytes"]
    shards = sharding.assign_shards(keyed.select(*group, F.col("text_bytes").alias("size")), group, "size")
    return keyed.join(shards, group).select(*docs.columns, "shard")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_identified),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_to_weights),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
