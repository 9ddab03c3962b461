"""Alert the experts on an article to what others write there, as a dump streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wikisift.operators.experts import experts_per_article
from wikisift.operators.revisions import article_pages
from wikisift.sources import history_dump, lake
from wikisift.streaming.jobs import batch_path, chunk_source, run_to_end

ALERT = "page_id long, r_id long, contributeur string, r_timestamp long, r_username string"
_KEY = ["page_id", "r_id", "contributeur"]


def watched_articles(history: DataFrame, k: int = 3) -> DataFrame:
    """(page_id, contributeur, latest): the experts on each article, and the time of the
    last revision that the stored history has of it."""
    latest = article_pages(history).groupBy(F.col("h_id").alias("page_id")) \
        .agg(F.max(F.array_max("h_revisions.r_timestamp")).alias("latest"))
    return experts_per_article(history, k).select("page_id", "contributeur").join(latest, "page_id")


def stream_expert_alerts(spark: SparkSession, source: str, history: DataFrame, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """(page_id, r_id, contributeur, r_timestamp, r_username): one alert for each expert on
    an article and each revision by somebody else that is later than all stored ones.

    Experts are taken from the history once, at the first start, so a restart goes on with
    the same ones. Each batch of chunks leaves its alerts in a folder of its own, which
    appears whole; a batch that is run again finds it and sends nothing. Pages may come
    again in later chunks, so alerts that an earlier batch has sent are left out."""
    watched, sent = f"{out}/watched", f"{out}/alerts"
    if not lake.path_exists(spark, watched):
        lake.write_table(watched_articles(history), watched)

    def handle(batch: DataFrame, batch_id: int) -> None:
        path = batch_path(sent, batch_id)
        if lake.path_exists(spark, path):
            return
        pages = article_pages(history_dump.read_history_dump(batch))
        revisions = pages.select(F.col("h_id").alias("page_id"), F.explode("h_revisions").alias("r")).select(
            "page_id", F.col("r.r_id").alias("r_id"), F.col("r.r_timestamp").alias("r_timestamp"),
            F.col("r.r_contributor.r_username").alias("r_username"))
        alerts = revisions.join(spark.read.parquet(watched), "page_id") \
            .where((F.col("r_timestamp") > F.col("latest")) & (F.col("r_username") != F.col("contributeur"))) \
            .select("page_id", "r_id", "contributeur", "r_timestamp", "r_username").dropDuplicates(_KEY)
        if lake.path_exists(spark, sent):
            alerts = alerts.join(spark.read.schema(ALERT).parquet(sent).select(*_KEY), _KEY, "left_anti")
        lake.write_table(alerts, path)

    run_to_end(chunk_source(spark, source, max_files_per_trigger), f"{out}/_checkpoint", handle)
    if not lake.path_exists(spark, sent):
        return spark.createDataFrame([], ALERT)
    return spark.read.schema(ALERT).parquet(sent).select("page_id", "r_id", "contributeur", "r_timestamp", "r_username")
