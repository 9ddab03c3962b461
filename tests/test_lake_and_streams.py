"""Lake round trips, write guards, snapshot merges and restartable streams."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from tests.conftest import assert_same_rows, data_dir
from wikisift.operators.revisions import flat_history
from wikisift.plans import ingest, jobs, snapshots
from wikisift.schemas import HISTORY
from wikisift.sources import lake, pagelinks_dump
from wikisift.streaming import jobs as streaming


@pytest.mark.parametrize("fmt", ["parquet", "avro"])
def test_history_and_links_survive_round_trip(spark, tmp_path, fmt):
    folder = data_dir("odd")
    hist = spark.read.parquet(f"{folder}/wiki_history.parquet")
    links = spark.read.parquet(f"{folder}/wiki_links.parquet")
    root = str(tmp_path / "lake")
    lake.write_history(hist, lake.table_path(root, "full", "history"), fmt, records_per_file=50)
    lake.write_pagelinks(links, lake.table_path(root, "full", "pagelinks"), fmt, records_per_file=1000)
    back = lake.scan_history(spark, root, "full", fmt)
    assert_same_rows(flat_history(back).collect(), flat_history(hist).collect())
    assert_same_rows(lake.scan_pagelinks(spark, root, "full", fmt).collect(), links.collect())
    files = [p for p in (tmp_path / "lake" / "full" / "history").rglob("part-*")]
    assert len(files) >= hist.count() // 50


def test_namespace_partitions_are_pruned(spark, tmp_path):
    folder = data_dir("odd")
    hist = spark.read.parquet(f"{folder}/wiki_history.parquet")
    root = str(tmp_path / "lake")
    lake.write_history(hist, lake.table_path(root, "full", "history"))
    back = lake.scan_history(spark, root, "full")
    assert back.columns == ["h_title", "h_namespace", "h_id", "h_revisions"]
    articles = back.where("h_namespace = 0")
    plan = articles._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(h_namespace" in plan and "(h_namespace#" in plan
    assert_same_rows(flat_history(articles).collect(), flat_history(hist.where("h_namespace = 0")).collect())


def test_write_refuses_existing_table_and_unknown_tier(spark, tmp_path):
    links = spark.read.parquet(f"{data_dir('sf0.001')}/wiki_links.parquet")
    path = str(tmp_path / "t")
    lake.write_pagelinks(links, path)
    with pytest.raises(FileExistsError):
        lake.write_pagelinks(links, path)
    with pytest.raises(ValueError):
        lake.scan_history(spark, str(tmp_path), "staging")


def test_scan_rejects_a_table_of_another_shape(spark, tmp_path):
    path = str(tmp_path / "bad")
    spark.range(3).withColumnRenamed("id", "pl_from").write.parquet(path)
    with pytest.raises(ValueError):
        lake.scan_pagelinks_path(spark, path)


def test_ingest_resume_keeps_completed_tables(spark, tmp_path):
    folder = data_dir("sf0.01")
    chunks = spark.read.parquet(f"{folder}/history_xml.parquet")
    out = str(tmp_path / "ingest")
    first = ingest.ingest_history(chunks, out)
    n = spark.read.parquet(first["history"]).count()
    with pytest.raises(FileExistsError):
        ingest.ingest_history(chunks, out)
    again = ingest.ingest_history(chunks, out, resume=True)
    assert spark.read.parquet(again["history"]).count() == n


def test_a_table_is_never_taken_for_that_of_another_dump(spark, tmp_path):
    small, other = data_dir("sf0.001"), data_dir("odd")
    out = str(tmp_path / "ingest")
    links = jobs.ingest_pagelinks_dump(spark, small, out).count()
    assert jobs.ingest_pagelinks_dump(spark, small, out, resume=True).count() == links
    for again in (False, True):
        with pytest.raises(FileExistsError):
            jobs.ingest_pagelinks_dump(spark, other, out, resume=again)
    merged = str(tmp_path / "merged")
    jobs.upsert_pagelinks_snapshot(spark, small, merged)
    with pytest.raises(FileExistsError):
        jobs.upsert_pagelinks_snapshot(spark, other, merged)


def test_scans_read_the_test_tier(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(Exception):
        jobs.scan_history(spark, root, "test").count()
    built = jobs.build_history_test_tier(spark, data_dir("sf0.001"), 3, root)
    assert_same_rows(jobs.scan_history(spark, root, "test").collect(), built.collect())
    built = jobs.build_links_test_tier(spark, data_dir("sf0.001"), 1, root)
    assert_same_rows(jobs.scan_pagelinks(spark, root, "test").collect(), built.collect())


def test_history_merge_moves_whole_pages_once(spark):
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in HISTORY])  # as stored tables are read
    page = lambda title, h_id: (title, 0, h_id, [])
    master = spark.createDataFrame([page("old", 1), page("kept", 2), page("kept", 2), page("no id", None), page("no id", None)], nullable)
    dump = spark.createDataFrame([page("new", 1), page("new", 1), page("added", 3), page("no id", None)], nullable)
    broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = snapshots.merge_history(master, dump)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        rows = [(r.h_title, r.h_id) for r in merged.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    assert sorted(rows, key=str) == [("added", 3), ("kept", 2), ("new", 1)] + [("no id", None)] * 3
    assert plan.count("Exchange hashpartitioning(h_id") == 3  # the pages of both sides, and the ids of the dump


def test_link_merge_replaces_links_of_dump_sources(spark):
    folder = data_dir("sf0.01")
    master = spark.read.parquet(f"{folder}/wiki_links.parquet")
    dump = pagelinks_dump.read_pagelinks_dump(spark.read.parquet(f"{folder}/links_sql.parquet"))
    merged = snapshots.merge_pagelinks(master, dump)
    sources = {r.pl_from for r in dump.select("pl_from").distinct().collect()}
    want = [tuple(r) for r in dump.collect()] + [tuple(r) for r in master.collect() if r.pl_from not in sources]
    assert sorted(map(tuple, merged.collect())) == sorted(want)
    assert sorted(map(tuple, snapshots.merge_pagelinks(merged, dump).collect())) == sorted(want)


def _split_source(spark, folder, table, key, parts, dest):
    rows = pq.read_table(f"{folder}/{table}.parquet")
    df = spark.createDataFrame(rows.to_pandas())
    bounds = sorted(r[0] for r in df.select(key).collect())
    step = max(1, len(bounds) // parts)
    cuts = [bounds[i] for i in range(0, len(bounds), step)][1:parts] + [bounds[-1] + 1]
    lo = bounds[0]
    paths = []
    for i, hi in enumerate(cuts):
        part = df.where((df[key] >= lo) & (df[key] < hi))
        p = f"{dest}/part{i}"
        part.coalesce(1).write.parquet(p)
        paths.append(p)
        lo = hi
    return paths


def _stage(paths, i, source):
    import os
    import shutil
    for f in os.listdir(paths[i]):
        if f.endswith(".parquet"):
            shutil.copy(f"{paths[i]}/{f}", f"{source}/p{i}-{f}")


def test_stream_history_ingest_survives_restarts(spark, tmp_path):
    folder = data_dir("sf0.01")
    staged = _split_source(spark, folder, "history_xml", "chunk_no", 3, str(tmp_path / "parts"))
    source = tmp_path / "source"
    source.mkdir()
    out = str(tmp_path / "out")
    _stage(staged, 0, source)
    streaming.stream_history_ingest(spark, str(source), out, max_files_per_trigger=1)
    for i in (1, 2):
        _stage(staged, i, source)
        streaming.stream_history_ingest(spark, str(source), out, max_files_per_trigger=1)
    streaming.stream_history_ingest(spark, str(source), out)
    got = streaming.streamed_flat_history(spark, f"{out}/history").collect()
    want = jobs.ingest_history_dump(spark, folder).collect()
    assert_same_rows(got, want)


def test_stream_counts_survive_restarts(spark, tmp_path):
    folder = data_dir("sf0.01")
    staged = _split_source(spark, folder, "history_xml", "chunk_no", 2, str(tmp_path / "parts"))
    source = tmp_path / "source"
    source.mkdir()
    _stage(staged, 0, source)
    hourly_out, users_out = str(tmp_path / "hourly"), str(tmp_path / "users")
    streaming.stream_hourly_edit_counts(spark, str(source), hourly_out)
    streaming.stream_contributor_counts(spark, str(source), users_out)
    _stage(staged, 1, source)
    hourly = streaming.stream_hourly_edit_counts(spark, str(source), hourly_out).collect()
    users = streaming.stream_contributor_counts(spark, str(source), users_out).collect()
    flat = jobs.ingest_history_dump(spark, folder)
    from pyspark.sql import functions as F
    from wikisift.functions.contributors import is_human
    want_h = flat.where("r_pos > 0").groupBy(
        F.timestamp_seconds(F.col("r_timestamp") - F.pmod("r_timestamp", F.lit(3600))).alias("w")).count()
    assert_same_rows(hourly, want_h.collect())
    want_u = flat.where(is_human("r_username", "r_contributor_id")).groupBy("r_username").count()
    assert_same_rows(users, want_u.collect())


def test_stream_pagelinks_ingest_matches_batch(spark, tmp_path):
    folder = data_dir("odd")
    got = jobs.stream_pagelinks_ingest(spark, folder, str(tmp_path / "out")).collect()
    assert_same_rows(got, jobs.ingest_pagelinks_dump(spark, folder).collect())


def test_streams_without_a_good_page_or_name(spark, tmp_path):
    user = "<contributor><username>{}</username><id>7</id></contributor>"  # made up
    page = ("<page><title>A</title><ns>0</ns><id>1</id><revision><id>{}</id><timestamp>2018-01-01T00:00:00Z</timestamp>"
            "{}</revision></page>")
    schema = "chunk_no long, dump_file string, xml string"
    spark.createDataFrame([(1, "f", "<page>")], schema).coalesce(1).write.parquet(str(tmp_path / "bad"))
    paths = streaming.stream_history_ingest(spark, str(tmp_path / "bad"), str(tmp_path / "out"))
    assert streaming.streamed_flat_history(spark, paths["history"]).count() == 0
    chunks = [(1, "f", page.format(1, user.format(""))), (2, "f", page.format(2, user.format("Ann")))]
    spark.createDataFrame(chunks, schema).coalesce(1).write.parquet(str(tmp_path / "named"))
    counts = streaming.stream_contributor_counts(spark, str(tmp_path / "named"), str(tmp_path / "counts"))
    assert [tuple(r) for r in counts.collect()] == [("Ann", 1)]
