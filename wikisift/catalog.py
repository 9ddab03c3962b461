"""Read the named tables of a data folder (one Parquet file or folder each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def wiki_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "wiki_history")


def wiki_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "wiki_links")


def history_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "history_xml")


def links_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "links_sql")


def expert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "expert_requests")
