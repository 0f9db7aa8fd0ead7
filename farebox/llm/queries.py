"""Named queries of the training-data operators over a folder of tables.

Each function takes a session and the folder, applies one operator with production settings to
its whole table, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    bpe, chat_views, language_id, license_scan, line_dedup, neighbour_search, phrases, quality_rules, secret_scan,
    sharding, simhash, source_mix,
)
from farebox.workspace import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def word_vocabulary_file() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: those of known patterns and those that a trained field adds."""
    docs = _table(spark, tables_dir, "documents")
    return secret_scan.summary(secret_scan.scan(docs, secret_scan.learned_field(docs)))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to ids and decoded again: token count and digests of both."""
    docs = _table(spark, tables_dir, "documents")
    return bpe.token_digests(bpe.encode_and_decode(docs, word_vocabulary_file()))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether the quality rules keep it."""
    judged = quality_rules.judged(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence mentions and labels."""
    return license_scan.summary(license_scan.scan(_table(spark, tables_dir, "documents")))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, at 150% of all words."""
    return source_mix.mixed_sizes(_table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by models of the labelled documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    models = language_id.learned(docs.where(~held_out))
    predicted = language_id.identified(docs, models)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one, exactly or but for one word."""
    return line_dedup.repeated_lines(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest doc_id of its group."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", simhash.hexadecimal("fingerprint").alias("fingerprint"), "component_id")


def render_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's point of view, with training spans."""
    return chat_views.rendered_views(_table(spark, tables_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbour_search.nearest(vectors, F.col("vec_id") % 100 == 0)


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language over all documents."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of sixteen with near equal bytes, and its place there.

    Shards follow sizes, not ids, so there is no shard that a document would take if one were added.
    """
    found = sharding.sharded_documents(_table(spark, tables_dir, "documents"), 16)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
