"""Alerts from a restarted stream and core numbers against plain versions."""

import random
from collections import defaultdict

from tests.conftest import assert_same_rows, data_dir
from tests.test_lake_and_streams import _split_source, _stage
from wikisift.operators.cores import core_numbers
from wikisift.plans import jobs
from wikisift.streaming import alerts


def _plain_alerts(spark, folder):
    experts, latest = defaultdict(list), defaultdict(lambda: -1)
    for r in jobs.experts_per_article(spark, folder).collect():
        experts[r.page_id].append(r.contributeur)
    for page in spark.read.parquet(f"{folder}/wiki_history.parquet").collect():
        latest[page.h_id] = max([latest[page.h_id], *(r.r_timestamp for r in page.h_revisions)])
    dump = jobs.ingest_history_dump(spark, folder).where("h_namespace = 0 AND r_pos > 0").collect()
    return {(r.h_id, r.r_id, name, r.r_timestamp, r.r_username) for r in dump for name in experts[r.h_id]
            if r.r_timestamp > latest[r.h_id] and r.r_username != name}


def test_alerts_are_sent_once_across_restarts(spark, tmp_path):
    folder = data_dir("sf0.01")
    want = _plain_alerts(spark, folder)
    assert want
    staged = _split_source(spark, folder, "history_xml", "chunk_no", 3, str(tmp_path / "parts"))
    source, history = tmp_path / "source", spark.read.parquet(f"{folder}/wiki_history.parquet")
    source.mkdir()
    for part in (2, 0, 1):
        _stage(staged, part, source)
        got = alerts.stream_expert_alerts(spark, str(source), history, str(tmp_path / "out"))
    (source / "again").mkdir()
    _stage(staged, 1, source / "again")
    for file in (source / "again").glob("*.parquet"):
        file.rename(source / f"again-{file.name}")  # the same chunks arrive in another file
    got = alerts.stream_expert_alerts(spark, str(source), history, str(tmp_path / "out"))
    assert_same_rows(got.collect(), sorted(want))
    assert_same_rows(jobs.stream_expert_alerts(spark, folder).collect(), sorted(want))


def test_cores_match_taking_nodes_away(spark):
    rng = random.Random(3)
    edges = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(250)} | {(100 + i, 100 + j) for i in range(9) for j in range(i + 1, 9)}
    edges |= {(0, i) for i in range(200, 260)} | {(i, i + 1) for i in range(300, 330)}
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    want, k = {}, 0
    while near:
        node = min(near, key=lambda v: len(near[v]))
        k = max(k, len(near[node]))
        want[node] = k
        for other in near.pop(node):
            near[other].discard(node)
    frame = spark.createDataFrame(sorted(edges), "x long, y long")
    assert dict(map(tuple, core_numbers(frame.repartition(3)).collect())) == want
    assert core_numbers(frame.limit(0)).count() == 0


def test_every_article_has_a_core(spark):
    got = jobs.article_cores(spark, data_dir("sf0.001"))
    articles = spark.read.parquet(f"{data_dir('sf0.001')}/wiki_history.parquet").where("h_namespace = 0").select("h_id").distinct()
    assert got.columns == ["page_id", "core"] and got.count() == articles.count() == got.select("page_id").distinct().count()
