"""Builds a tokenised training corpus from a table of documents.

The stages run in order, each on all that its predecessor kept: documents in no known language
go, lines that repeat earlier ones go, one document of each near-duplicate group stays, the
sources are mixed to their target weights (a document may then occur twice), and the texts are
encoded.  Each stage's result is written as Parquet in the shared work folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import workspace
from farebox.llm import bpe, language_id, line_dedup, queries, simhash, source_mix


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that no language learned from the labelled ones explains."""
    return language_id.accepted(docs, language_id.learned(docs))


def fresh_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines that repeat earlier ones, and documents left without a word."""
    cut = line_dedup.without_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each document as often as the mix of sources asks for."""
    return source_mix.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, their number, and a digest of the text they decode to."""
    tokens = bpe.encode_and_decode(docs, queries.word_vocabulary_file())
    return tokens.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("known_languages", known_languages),
    ("fresh_lines", fresh_lines),
    ("distinct_documents", distinct_documents),
    ("mixed_sources", mixed_sources),
    ("encoded", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded corpus of the folder's ``documents`` table."""
    folder = workspace.run_folder(spark, "corpus")
    docs = spark.read.parquet(workspace.table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
