"""Each operator applied to its whole table: functions of (session, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.llm import (alignment, bpe, decontamination, exact_dedup, language, near_dedup, passage_dedup, rank_queue, sharding,
                           token_counts, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by the lower-casing word tokenizer, and which exceed 2,048."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text that they decode to."""
    coded = bpe.encode_and_decode(_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards of nearly equal size."""
    return sharding.shard_by_bytes(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of its near copies."""
    return near_dedup.find_near_copies(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    left = passage_dedup.remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page; likelihoods are learned from the documents' languages."""
    return language.identify(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def rank_table_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids by the table of merge ranks, and of the bytes that they decode to."""
    coded = rank_queue.encode_and_decode(_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokens of every document end together, and how common such pairs are."""
    pair = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    aligned = alignment.align(_table(spark, folder, "documents"), *pair)
    # The groups are replaced by their digest before anything is written.
    short = aligned.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
    scored = alignment.score_links(short, *pair)
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
