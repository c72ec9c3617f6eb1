"""Turns raw documents into token ids, one stage after another.

Each stage reads what the one before it kept, so a run can start again at any of
them. All but the last return the columns of documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import decontamination, language, lines, near_duplicates, pieces
from tickerlake.session import new_run_dir

#: A text stays if its words' languages are recognised with at least this mean probability.
SURE_WORDS = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose words are of known languages, one or several; lang is set where it was missing.

    Rows without doc_id go; a row that is repeated stays repeated.
    """
    found = language.identify(docs, language.learn(docs)).where((F.col("lang_pred") != language.UNKNOWN) & (F.col("sure") >= SURE_WORDS))
    named = found.groupBy("doc_id").agg(F.min("lang_pred").alias("named")).withColumnRenamed("doc_id", "id")
    joined = docs.join(named, docs["doc_id"] == named["id"])
    return joined.select(*[F.coalesce(docs[c], named["named"]).alias(c) if c == "lang" else docs[c] for c in docs.columns])


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that stand earlier in the corpus; documents without anything left go."""
    kept = lines.without_repeated_lines(docs).where(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")) != "")
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most of its five-word shingles."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where(F.size("hit") > 0).select("doc_id"), "doc_id", "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, by the vocabulary in the folder that TOKENIZER_DIR names."""
    return pieces.encode(docs, Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_language", known_language),
    ("new_lines", new_lines),
    ("one_of_each", one_of_each),
    ("without_benchmark", without_benchmark),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder, each written to the shared folder and read again."""
    docs, target = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
