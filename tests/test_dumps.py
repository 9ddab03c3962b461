"""Dump readers against plain-Python parsers of the same rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tests.plain_parsers import (flat_rows, lossless_title, parse_page_chunk, redirect_target,
                                     split_tuples, statements)
from wikisift.plans import ingest, jobs
from wikisift.sources import pagelinks_dump

DATASETS = ["sf0.001", "sf0.01", "odd"]


def _chunks(folder):
    rows = pq.read_table(f"{folder}/history_xml.parquet").to_pylist()
    return sorted(rows, key=lambda r: r["chunk_no"])


def _lines(folder):
    rows = pq.read_table(f"{folder}/links_sql.parquet").to_pylist()
    return sorted(((r["line_no"], r["line"]) for r in rows), key=lambda t: t[0])


def expected_history(folder):
    good, bad = [], []
    for r in _chunks(folder):
        if "<page" not in r["xml"]:
            continue
        reason, page = parse_page_chunk(r["xml"])
        if reason:
            bad.append((r["chunk_no"], r["dump_file"], reason))
        else:
            good.append((r["chunk_no"], page))
    return good, bad


@pytest.mark.parametrize("dataset", DATASETS)
def test_ingest_history_matches_python_parser(spark, dataset):
    folder = data_dir(dataset)
    good, _ = expected_history(folder)
    want = [row for _, page in good for row in flat_rows(page)]
    got = jobs.ingest_history_dump(spark, folder).collect()
    assert_same_rows(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_bad_chunks_match_python_parser(spark, dataset):
    folder = data_dir(dataset)
    _, bad = expected_history(folder)
    got = jobs.invalid_history_chunks(spark, folder).collect()
    assert_same_rows(got, bad)


def test_history_test_tier_takes_first_good_chunks(spark):
    folder = data_dir("sf0.01")
    good, _ = expected_history(folder)
    n = 7
    want = [row for _, page in good[:n] for row in flat_rows(page)]
    got = jobs.build_history_test_tier(spark, folder, n=n).collect()
    assert_same_rows(got, want)


def test_a_test_tier_looks_further_where_the_first_pages_are_bad(spark):
    page = "<page><title>P{0}</title><ns>0</ns><id>{0}</id></page>"  # made up
    chunks = [(i, "f", "<page>" if i < 50 else page.format(i)) for i in range(60)]
    rows = spark.createDataFrame(chunks, "chunk_no long, dump_file string, xml string").repartition(3)
    assert sorted(r.h_id for r in ingest.history_test_tier(rows, 2).collect()) == [50, 51]
    assert ingest.history_test_tier(rows, 100).count() == 10
    assert ingest.history_test_tier(rows, 0).count() == 0


def stored_title(raw):
    """The tables' titles hold no backslash before their last character, so the
    stored form is the real title without its double quotes."""
    return lossless_title(raw).replace('"', "")


def expected_links(folder, lossless=False):
    rows, bad = [], []
    for line_no, n_bad, body in statements(_lines(folder)):
        tuples = split_tuples(body) if body is not None else None
        if n_bad or tuples is None:
            bad.append((line_no, n_bad, tuples is not None, len(tuples) if tuples else None))
        for k, (a, b, raw, d) in enumerate(tuples or []):
            title = lossless_title(raw) if lossless else stored_title(raw)
            rows.append((line_no, k + 1, a, b, raw, d, title))
    return rows, bad


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("lossless", [False, True])
def test_ingest_pagelinks_matches_python_parser(spark, dataset, lossless):
    folder = data_dir(dataset)
    rows, _ = expected_links(folder, lossless)
    want = [(a, b, title, d) for _, _, a, b, _, d, title in rows]
    job = jobs.ingest_pagelinks_dump_lossless if lossless else jobs.ingest_pagelinks_dump
    assert_same_rows(job(spark, folder).collect(), want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_tuples_and_titles_match_python_parser(spark, dataset):
    folder = data_dir(dataset)
    rows, bad = expected_links(folder)
    got = jobs.explode_insert_tuples(spark, folder).collect()
    assert_same_rows(got, [(ln, k, a, b, raw, d) for ln, k, a, b, raw, d, _ in rows])
    titles = jobs.normalize_link_title(spark, folder).collect()
    want = [(ln, k, stored_title(raw), lossless_title(raw)) for ln, k, _, _, raw, _, _ in rows]
    assert_same_rows(titles, want)
    assert_same_rows(jobs.invalid_link_statements(spark, folder).collect(), bad)


@pytest.mark.parametrize("dataset", DATASETS)
def test_utf8_cleaning_matches_python_ignore(spark, dataset):
    folder = data_dir(dataset)
    want = [(n, raw.decode("utf-8", "ignore")) for n, raw in _lines(folder)]
    assert_same_rows(jobs.drop_invalid_utf8_lines(spark, folder).collect(), want)


def test_utf8_cleaning_edge_bytes(spark):
    # made-up byte strings covering truncated, overlong, surrogate and valid sequences
    samples = [b"A\xffB", b"\xe2\x82", b"\xe2\x82A", b"\xc0\xaf", b"\xed\xa0\x80x",
               b"\xef\xbf\xbd\xff", b"\xf0\x9f\x98\x80", b"\xf4\x90\x80\x80", b"ok\r", b""]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, b binary")
    from wikisift.functions.text import bad_utf8_byte_count, drop_invalid_utf8
    got = df.select("i", drop_invalid_utf8("b"), bad_utf8_byte_count("b")).orderBy("i").collect()
    for (i, text, n_bad), raw in zip(got, samples):
        want = raw.decode("utf-8", "ignore")
        assert text == want, (raw, text, want)
        assert n_bad == len(raw) - len(want.encode("utf-8"))


def test_link_title_cases(spark):
    # made-up raw titles: escapes, commas, parentheses and a tuple separator inside quotes
    cases = [("A_B", "A B", "A B"), ("a,b,_c", "a,b, c", "a,b, c"), ("L\\'eau", "L'eau", "L'eau"),
             ('Le_\\"Chien\\"', "Le Chien", 'Le "Chien"'), ("fin\\\\", "fin\\", "fin\\"),
             ("a\\\\b", "a\\\\b", "a\\b"), ("f(x),(y)", "f(x),(y)", "f(x),(y)")]
    df = spark.createDataFrame([(raw,) for raw, _, _ in cases], "raw string")
    from wikisift.functions.titles import normalize_link_title
    got = df.select("raw", normalize_link_title("raw"), normalize_link_title("raw", lossless=True)).collect()
    assert [tuple(r) for r in got] == cases


def test_oversized_number_makes_a_statement_malformed(spark):
    # made-up statements: the second holds a number beyond 64 bits
    insert = "INSERT INTO `pagelinks` VALUES "
    lines = spark.createDataFrame([(1, bytearray((insert + "(1,0,'A',0);").encode())),
                                   (2, bytearray((insert + "(1,0,'A',0),(99999999999999999999,0,'B',0);").encode()))],
                                  "line_no long, line binary")
    assert [r.line_no for r in pagelinks_dump.explode_insert_tuples(lines).collect()] == [1]
    assert [r.line_no for r in pagelinks_dump.invalid_link_statements(lines).collect()] == [2]


def test_statement_with_broken_body_yields_no_rows(spark):
    # made-up statements: one clean, one whose title breaks the tuple list
    lines = [(1, b"INSERT INTO `pagelinks` VALUES (1,0,'A_(b),(c)',0),(2,0,'B',0);"),
             (2, b"INSERT INTO `pagelinks` VALUES (1,0,'Bad',0),(2,0,'unterminated,0);"),
             (3, b"INSERT INTO `other` VALUES (5,0,'X',0);"),
             (4, b"INSERT INTO `pagelinks` VALUES (7,0,'C',0);\r")]
    df = spark.createDataFrame(lines, "line_no long, line binary")
    got = pagelinks_dump.read_pagelinks_dump(df).collect()
    assert sorted(tuple(r) for r in got) == [(1, 0, "A (b),(c)", 0), (2, 0, "B", 0), (7, 0, "C", 0)]
    bad = pagelinks_dump.invalid_link_statements(df).collect()
    assert [(r.line_no, r.well_formed) for r in bad] == [(2, False)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_redirect_pages_match_python_parser(spark, dataset):
    folder = data_dir(dataset)
    good, _ = expected_history(folder)
    titles = {p[0] for _, p in good if p[1] == 0}
    titles |= {r[0] for r in duck(folder).execute(
        "SELECT DISTINCT h_title FROM wiki_history WHERE h_namespace = 0").fetchall()}
    want = {}
    for r in _chunks(folder):
        if "<page" not in r["xml"]:
            continue
        target = redirect_target(r["xml"])
        if target is not None:
            _, (title, ns, pid, _) = parse_page_chunk(r["xml"])
            want[pid] = (pid, title, ns, target, target in titles)
    got = jobs.redirect_pages(spark, folder).collect()
    assert_same_rows(got, list(want.values()))
