"""Raw dump files read from disk give the same tables as the chunk and line
tables, and the command line runs the whole flow on them."""

from __future__ import annotations

import pyarrow.parquet as pq

from tests.conftest import assert_same_rows, data_dir
from wikisift.__main__ import main
from wikisift.operators import experts
from wikisift.operators.revisions import flat_history
from wikisift.sources import lake


def _write_dumps(folder, tmp_path):
    chunks = sorted(pq.read_table(f"{folder}/history_xml.parquet").to_pylist(), key=lambda r: r["chunk_no"])
    xml_path = tmp_path / "dump.xml"
    xml_path.write_text("".join(r["xml"] for r in chunks), encoding="utf-8")
    lines = sorted(pq.read_table(f"{folder}/links_sql.parquet").to_pylist(), key=lambda r: r["line_no"])
    sql_path = tmp_path / "dump.sql"
    sql_path.write_bytes(b"\n".join(r["line"] for r in lines) + b"\n")
    return str(xml_path), str(sql_path)


def test_command_line_flow(spark, tmp_path, capsys):
    folder = data_dir("sf0.01")
    xml_path, sql_path = _write_dumps(folder, tmp_path)
    root = str(tmp_path / "lake")
    assert main(["ingest-history", xml_path, root]) == 0
    assert main(["ingest-links", sql_path, root]) == 0
    assert main(["ingest-history", xml_path, root, "--tier", "test", "--pages", "5"]) == 0
    assert lake.scan_history(spark, root, "test").count() == 5
    hist = lake.scan_history(spark, root, "full")
    title = hist.where("h_namespace = 0").orderBy("h_id").first()["h_title"]
    assert main(["find-experts", title.replace(" ", "_"), root]) == 0
    assert main(["inspect", root]) == 0
    requests = f"{folder}/expert_requests.parquet"
    links = lake.scan_pagelinks(spark, root, "full")
    reqs = spark.read.parquet(requests)
    for flags, want in [([], experts.find_experts_batch(hist, links, reqs)),
                        (["--lenient"], experts.find_experts_batch_lenient(hist, links, reqs)),
                        (["--recent-months", "6"], experts.recent_experts_batch(hist, links, reqs, 6))]:
        out_dir = str(tmp_path / f"batch{len(flags)}")
        assert main(["experts-batch", requests, root, out_dir, *flags]) == 0
        assert_same_rows(spark.read.parquet(out_dir).collect(), want.collect())
    out = capsys.readouterr().out
    assert "Page Id:" in out and "contributeur" in out
