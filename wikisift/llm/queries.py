"""The text operators applied to whole tables: each function reads the Parquet
tables of a folder and returns one row per document or page, or per match."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from wikisift.catalog import table
from wikisift.llm import (decontamination, fingerprints, jaccard_join, language_id, lexical_search, main_text, mixing,
                          personal_data, sharding, substring_dedup, word_bpe)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that stand
    earlier in the corpus: sizes, removed runs and the SHA-256 of the rest."""
    return substring_dedup.without_repeats(table(spark, data_dir, "documents")).drop("kept")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document. One document in five is held out
    of training, so that comparing it with its lang gives an honest accuracy."""
    docs = table(spark, data_dir, "documents")
    profiles = language_id.language_profiles(docs.where(~language_id.held_out()))
    return language_id.predict_language(docs, profiles) \
        .select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    found = personal_data.personal_data(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base", 256).alias("base_sha256"), "spans", "n_disguised")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources takes of each document."""
    return mixing.mixture(table(spark, data_dir, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken", "copies")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.main_text(table(spark, data_dir, "pages"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold, and in how many edits they differ."""
    return decontamination.benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, compared with that of an edited copy, whose
    second half comes from the next document, and with the next document's."""
    docs = table(spark, data_dir, "documents").where("doc_id IS NOT NULL") \
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = fingerprints.with_next(docs, text=F.col("text"), kept=fingerprints.winnowed("text"))
    edited = F.expr("concat(left(text, length(text) - length(text) div 2), left(next_text, length(text) div 2))")
    docs = docs.withColumn("edited", edited).withColumn("edited_kept", fingerprints.winnowed("edited"))
    return docs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.readable("kept").alias("fingerprint"), fingerprints.readable("edited_kept").alias("edited_fingerprint"),
        fingerprints.likeness("kept", "edited_kept").alias("near_edited"),
        fingerprints.likeness("kept", "next_kept").alias("near_next"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard, of 16 with nearly equal bytes, and the slot of each document."""
    docs = table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", sharding.text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.sharded(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard_join.near_duplicate_groups(table(spark, data_dir, "documents"))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, rare words first."""
    return lexical_search.best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens each document has, with the SHA-256 of its token ids and of the
    text that they decode to. The vocabulary defaults to the one in TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = table(spark, data_dir, "documents") \
        .select("doc_id", word_bpe.token_ids(F.col("text"), vocabulary).alias("ids")) \
        .withColumn("decoded", word_bpe.token_text(F.col("ids"), vocabulary))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
