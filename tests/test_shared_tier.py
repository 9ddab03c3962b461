"""Both master tables in one folder per tier, and the expert search on them."""

from collections import Counter

import pytest

from tests.conftest import assert_same_rows, data_dir
from tests.test_dumps import expected_history, expected_links
from wikisift.operators.revisions import flat_history
from wikisift.plans import ingest, jobs
from wikisift.sources import lake


def _plain_experts(pages, links, requests, k=3):
    """The expert search over parsed pages and links, one request after another."""
    rows = []
    articles = [(title, pid, [r for r in revs]) for title, ns, pid, revs in pages if ns == 0]
    for request_id, typed in requests:
        subject = typed.replace("_", " ")
        ids = [pid for title, pid, _ in articles if title == subject]
        if not ids:
            continue
        inbound = {source for source, title in links if title == subject}
        outbound = {title for source, title in links if source == min(ids)}
        counts = Counter(
            r["r_username"] for title, pid, revs in articles if pid == min(ids) or pid in inbound or title in outbound
            for r in revs if r["r_contributor_id"] != -911 and r["r_username"] not in ("No name", "script de conversion")
            and "bot" not in r["r_username"].lower())
        best = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:k]
        rows += [(request_id, rank, name, n) for rank, (name, n) in enumerate(best, 1)]
    return rows


@pytest.mark.parametrize("tier", ["full", "test"])
def test_experts_from_dumps_match_a_plain_search(spark, tmp_path, tier):
    folder = data_dir("sf0.01")
    pages = [page for _, page in expected_history(folder)[0]]
    tuples, _ = expected_links(folder)
    if tier == "test":
        pages = pages[:jobs.DEFAULT_HISTORY_TIER_PAGES]
        kept = set(spark.read.parquet(f"{folder}/links_sql.parquet").where("cast(line as string) like 'INSERT INTO `pagelinks`%'")
                   .orderBy("line_no").limit(jobs.DEFAULT_LINKS_TIER_STATEMENTS).toPandas()["line_no"])
        tuples = [t for t in tuples if t[0] in kept]
    links = {(t[2], t[6]) for t in tuples if t[3] == 0 and t[5] == 0}
    requests = [(r.request_id, r.title) for r in spark.read.parquet(f"{folder}/expert_requests.parquet").collect()]
    want = _plain_experts(pages, links, requests)
    assert want or tier == "test"
    root = str(tmp_path / "lake")
    assert_same_rows(jobs.experts_from_dumps(spark, folder, tier, root=root).collect(), want)
    visible = [p.name for p in (tmp_path / "lake" / tier).iterdir() if p.name[0] not in "_."]
    assert {name.split(".")[0] for name in visible} == {"revisions", "pagelinks"}
    with pytest.raises(FileExistsError):
        jobs.experts_from_dumps(spark, folder, tier, root=root)


def test_unknown_tier_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError):
        jobs.experts_from_dumps(spark, data_dir("sf0.001"), "staging", root=str(tmp_path))


@pytest.mark.parametrize("fmt", ["parquet", "avro"])
def test_a_stopped_run_is_finished_from_its_own_files(spark, tmp_path, monkeypatch, fmt):
    folder, root = data_dir("odd"), str(tmp_path / "lake")
    chunks, lines = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("history_xml", "links_sql"))
    rename, moved = lake._rename, []

    def stops_early(spark, source, target):
        if "/revisions." in target and len(moved) == 2:
            raise OSError("stopped")
        moved.append(target)
        rename(spark, source, target)

    monkeypatch.setattr(lake, "_rename", lambda *a: stops_early(*a) if "revisions" in a[2] and "quarantine" not in a[2] else rename(*a))
    with pytest.raises(OSError):
        ingest.fill_shared_tier(chunks, lines, root, fmt=fmt, records_per_file=20)
    monkeypatch.undo()
    with pytest.raises(FileNotFoundError):
        lake.scan_shared(spark, root, "full", "revisions", fmt)
    with pytest.raises(FileExistsError):
        ingest.fill_shared_tier(chunks, lines, root, fmt=fmt)
    for _ in range(2):
        ingest.fill_shared_tier(chunks, lines, root, fmt=fmt, records_per_file=20, resume=True)
        stored = lake.scan_shared(spark, root, "full", "revisions", fmt)
        assert_same_rows(flat_history(stored).collect(), jobs.ingest_history_dump(spark, folder).collect())
        assert_same_rows(lake.scan_shared(spark, root, "full", "pagelinks", fmt).collect(),
                         jobs.ingest_pagelinks_dump(spark, folder).collect())
    bad = spark.read.parquet(f"{root}/quarantine/full/revisions")
    assert_same_rows(bad.collect(), jobs.invalid_history_chunks(spark, folder).collect())
