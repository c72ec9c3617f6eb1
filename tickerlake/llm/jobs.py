"""The operators applied to the tables of a folder, one function of (spark, folder) for each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import decontamination, language, licenses, lines, near_duplicates, pieces, quality, sharding, substrings, toxicity
from tickerlake.operators.joins import broadcast_if_small


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, hard limits and likeness to documents labelled good, for every document."""
    labels = _table(spark, folder, "labels")
    return quality.quality(_table(spark, folder, "documents"), labels.where((F.col("quality") == 1) & (F.col("toxic") == 0)))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; shards have nearly equal sizes."""
    placed = sharding.shard(_table(spark, folder, "documents"))
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements found in every document."""
    return licenses.licenses(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and from which items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (F.size("hit") > 0).alias("contaminated")
    )


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from four fifths of the documents."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.identify(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs; one of each group is kept."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and a digest of the rest."""
    found = substrings.without_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces of the vocabulary in the folder that TOKENIZER_DIR names."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return pieces.encode(_table(spark, folder, "documents"), model)


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every document that repeat an earlier line, up to two edits."""
    return lines.repeated_lines(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of four fifths of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    found = toxicity.score(docs, toxicity.fit(docs.where(~held_out).join(broadcast_if_small(labels), "doc_id")))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
