"""Turn a table of documents into the shards of a training corpus.

Each stage takes the documents that the one before it kept and is written before
the next one starts, so a lost executor never costs more than one stage.

The first stage numbers the rows and the last one drops the numbers. Stages in
between decide by them, as a doc_id may be missing or stand for several texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wikisift.catalog import table
from wikisift.llm import decontamination, jaccard_join, language_id, mixing, sharding
from wikisift.llm.common import written


ROW = "_row"


def _by_row(docs: DataFrame) -> DataFrame:
    """docs with the row's number in place of its doc_id, which is put aside."""
    return docs.withColumnsRenamed({"doc_id": "_doc_id", ROW: "doc_id"})


def _by_id(docs: DataFrame) -> DataFrame:
    return docs.withColumnsRenamed({"doc_id": ROW, "_doc_id": "doc_id"})


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language, as judged from the others, and
    number the rest."""
    known = language_id.identified(docs, language_id.language_profiles(docs))
    return known.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep one with the smallest doc_id."""
    groups = jaccard_join.near_duplicate_groups(_by_row(docs)).select(F.col("doc_id").alias("_member"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    kept = docs.select("doc_id", ROW).join(groups, F.col(ROW) == F.col("_member")) \
        .groupBy("component_id").agg(first.alias("_kept"))
    return docs.join(kept, docs[ROW] == kept["_kept"], "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return _by_id(decontamination.without_leaks(_by_row(docs), table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their wanted shares."""
    return _by_id(mixing.mixed_documents(_by_row(docs)))


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard and slot of each document."""
    return sharding.sharded(docs.drop(ROW))


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
