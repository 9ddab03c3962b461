"""Streaming ingest and streaming counts over dump tables.

Sources are folders of dump rows (history chunks or link-dump lines) read
with the file stream source, whose offsets are kept in the query's
checkpoint. Every micro-batch is written by foreachBatch into its own
folder, named after the batch id, through the lake's atomic write; a batch
replayed after a stop finds its folder already complete and is skipped.
Together this gives exactly-once results across stops and restarts.

Counting jobs keep running totals in the streaming state store (no
watermark: a late revision still updates its hour) and append only the
keys that changed in each batch; the answer is the latest value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from wikisift.functions.contributors import is_human
from wikisift.functions.timefmt import epoch_seconds, utc_hour_start
from wikisift.operators.revisions import flat_history
from wikisift.schemas import HISTORY
from wikisift.sources import history_dump, lake, pagelinks_dump


def chunk_source(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    """Stream the Parquet files of a table: a folder of files, or one file
    (then its folder is watched for that file name)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not lake.is_directory(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _write_batch(df: DataFrame, root: str, batch_id: int, writer) -> None:
    path = batch_path(root, batch_id)
    if lake.path_exists(df.sparkSession, path):
        return
    writer(df, path)


def run_to_end(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_history_ingest(spark: SparkSession, source: str, out: str,
                          max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Ingest a folder of history chunks into <out>/history (nested master
    rows, one folder per batch) and <out>/quarantine, with progress in
    <out>/_checkpoint. Call again with the same arguments to resume."""
    hist, bad = f"{out}/history", f"{out}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if lake.path_exists(spark, batch_path(hist, batch_id)):
            return  # written last, so the batch is complete
        parsed = lake.kept(history_dump.parse_chunks(batch), "parsed-batch")
        _write_batch(parsed.where(F.col("reason").isNotNull()).select("chunk_no", "dump_file", "reason"),
                     bad, batch_id, lambda d, p: lake.write_table(d, p))
        _write_batch(history_dump.shape_history(parsed).drop("chunk_no"), hist, batch_id,
                     lambda d, p: lake.write_history(d, p))

    run_to_end(chunk_source(spark, source, max_files_per_trigger), f"{out}/_checkpoint", handle)
    return {"history": hist, "quarantine": bad}


def stream_pagelinks_ingest(spark: SparkSession, source: str, out: str,
                            max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Ingest a folder of link-dump lines into <out>/pagelinks and
    <out>/quarantine, resumable like stream_history_ingest."""
    links, bad = f"{out}/pagelinks", f"{out}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if lake.path_exists(spark, batch_path(links, batch_id)):
            return  # written last, so the batch is complete
        stmts = lake.kept(pagelinks_dump.pagelinks_statements(batch).drop("body"), "split-batch")
        _write_batch(pagelinks_dump.bad_statements(stmts), bad, batch_id,
                     lambda d, p: lake.write_table(d, p))
        _write_batch(pagelinks_dump.statement_links(stmts), links, batch_id,
                     lambda d, p: lake.write_pagelinks(d, p))

    run_to_end(chunk_source(spark, source, max_files_per_trigger), f"{out}/_checkpoint", handle)
    return {"pagelinks": links, "quarantine": bad}


def streamed_flat_history(spark: SparkSession, hist_root: str) -> DataFrame:
    """Flat rows of a streamed history table (one row per revision). The
    batch and namespace folders become columns on read. The fixed schema is given,
    as batches without a good page leave no file that tells it."""
    return flat_history(spark.read.schema(HISTORY).parquet(hist_root).select(*HISTORY.names))


def _good_revisions(chunks: DataFrame) -> DataFrame:
    return history_dump.good_chunk_revisions(chunks)


def _latest_per_key(updates: DataFrame, keys: list[str], value: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").cast("long").desc())
    return updates.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*keys, value)


def stream_hourly_edit_counts(spark: SparkSession, source: str, out: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """(window_start, n_revisions): revisions of good chunks per UTC hour,
    counted by a stateful streaming aggregation without a watermark (late
    revisions are never dropped)."""
    updates_root = f"{out}/updates"
    revs = _good_revisions(chunk_source(spark, source, max_files_per_trigger))
    hourly = revs.select(utc_hour_start(epoch_seconds(F.col("r.timestamp"))).alias("window_start")) \
        .groupBy("window_start").agg(F.count(F.lit(1)).alias("n_revisions"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, updates_root, batch_id, lambda d, p: lake.write_table(d, p))

    run_to_end(hourly, f"{out}/_checkpoint", handle, output_mode="update")
    return _latest_per_key(spark.read.parquet(updates_root), ["window_start"], "n_revisions")


def stream_contributor_counts(spark: SparkSession, source: str, out: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """(contributeur, quantite): running count of human revisions per name
    over the good chunks of the dump, all namespaces."""
    updates_root = f"{out}/updates"
    revs = _good_revisions(chunk_source(spark, source, max_files_per_trigger))
    c = F.col("r.contributor")
    name = F.nullif(c["username"], F.lit(""))  # an empty name is none, as in the master history
    counts = revs.where(is_human(name, c["id"])).groupBy(name.alias("contributeur")) \
        .agg(F.count(F.lit(1)).alias("quantite"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, updates_root, batch_id, lambda d, p: lake.write_table(d, p))

    run_to_end(counts, f"{out}/_checkpoint", handle, output_mode="update")
    return _latest_per_key(spark.read.parquet(updates_root), ["contributeur"], "quantite")
