"""Joins and models on made-up wikis with a hub page."""

from __future__ import annotations

import random
from collections import Counter

from tests.conftest import data_dir
from wikisift.operators.activity import co_editor_pairs
from wikisift.schemas import HISTORY, PAGELINKS


def made_up_pages(spark, edits: dict[int, list[str]]):
    """Articles 'Page <id>' edited by the named people, one revision each; made up for the tests."""
    rows, number = [], 0
    for page, names in edits.items():
        revisions = []
        for name in names:
            number += 1
            revisions.append((number, -911, 1_500_000_000 + number, (name, 7, None), None, None, "wikitext",
                              "text/x-wiki", (number, 10), None))
        rows.append((f"Page {page}", 0, page, revisions))
    return spark.createDataFrame(rows, HISTORY)


def test_recommender_finds_the_experts_of_a_topic(spark):
    """Two topics with five editors each, and a hub that all ten edit. A stub
    without edits is linked with its topic and the hub: its topic's editors
    are its hidden experts. A stub with one edit has factors of its own."""
    from wikisift.operators.learning import expert_recommender
    edits, links = {100: [f"{topic}{i}" for topic in "AB" for i in range(5)]}, []
    for t, topic in enumerate("AB"):
        pages = range(10 * t + 1, 10 * t + 9)
        edits |= {p: [f"{topic}{i}" for i in range(5)] * 3 for p in pages}
        edits[50 + t] = []
        links += [(50 + t, 0, f"Page {p}", 0) for p in (*list(pages)[:3], 100)]
    edits[60] = ["A0"]
    links += [(60, 0, "Page 100", 0)]
    rows = expert_recommender(made_up_pages(spark, edits), spark.createDataFrame(links, PAGELINKS), rank=4).collect()
    found = {page: {r.contributeur[0] for r in rows if r.page_id == page} for page in (50, 51, 60)}
    assert found == {50: {"A"}, 51: {"B"}, 60: {"A"}}


def test_expert_changes_names_who_moved(spark):
    """Made-up rankings: Ann and Bob swap places, Cid keeps his with a new count, Dee enters elsewhere."""
    from wikisift.operators.experts import expert_changes
    columns = "subject_id long, rank int, contributeur string, quantite long"
    before = spark.createDataFrame([(1, 1, "Ann", 9), (1, 2, "Bob", 8), (1, 3, "Cid", 2)], columns)
    after = spark.createDataFrame([(1, 1, "Bob", 10), (1, 2, "Ann", 9), (1, 3, "Cid", 3), (2, 1, "Dee", 1)], columns)
    assert sorted(map(tuple, expert_changes(before, after).collect()), key=lambda r: r[:2]) == [
        (1, "Ann", 1, 2, 9, 9), (1, "Bob", 2, 1, 8, 10), (2, "Dee", None, 1, None, 1)]


def test_bot_model_is_fitted_on_stored_features(spark):
    """Accounts made up for the test; the model must not read their history in every fit."""
    from wikisift.operators.learning import bot_account_classifier
    edits = {page: [f"Made up {page % 12}", f"MadeUpBot {page % 9}"] * 3 for page in range(1, 60)}
    files = bot_account_classifier(made_up_pages(spark, edits)).inputFiles()
    assert files and all("account-features" in f for f in files)


def test_names_of_a_hub_page_travel_once_per_group_of_subjects(spark):
    """Made-up pairs: page 0 is in all neighbourhoods, subject 0 has the most pages."""
    from wikisift.operators.experts import experts_on_pages
    pairs = {(s, p) for s in range(40) for p in (0, s, s + 1)} | {(0, p) for p in range(30)}
    names = {(p, f"Made up {i}"): (p * i) % 7 + 1 for p in range(41) for i in range(1, 9 if p else 30)}
    found = experts_on_pages(spark.createDataFrame(sorted(pairs), "subject_key long, page_id long"),
                             spark.createDataFrame([(*k, n) for k, n in names.items()], "page_id long, contributor string, n long"),
                             k=3, many=10)
    sums = Counter()
    for s, p in pairs:
        sums.update({(s, name): n for (page, name), n in names.items() if page == p})
    expected = [(s, rank, name, n) for s in range(40) for rank, (n, name) in enumerate(
        sorted(((n, name) for (of, name), n in sums.items() if of == s), key=lambda x: (-x[0], x[1]))[:3], 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert "hashpartitioning(group#" in found._jdf.queryExecution().executedPlan().toString()


def test_no_step_makes_a_row_for_each_subject_and_name_of_a_hub(spark):
    """Made-up pairs: 200 subjects share page 0, which has 300 names."""
    from wikisift.operators.experts import experts_on_pages
    pairs = spark.range(1, 201).selectExpr("id AS subject_key", "explode(array(0L, id)) AS page_id")
    names = spark.range(300).selectExpr("0L AS page_id", "concat('Made up ', id) AS contributor", "id + 1 AS n")
    own = spark.range(1, 201).selectExpr("id AS page_id", "'Made up 7' AS contributor", "291L AS n")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = experts_on_pages(pairs, names.unionByName(own), k=3)
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(map(tuple, rows)) == [(s, rank, f"Made up {i}", n) for s in range(1, 201)
                                        for rank, i, n in ((1, 299, 300), (2, 298, 299), (3, 7, 299))]

    def most_rows(step):
        made = step.metrics().get("numOutputRows")
        below = step.children()
        return max([made.get().value() if made.isDefined() else 0, *(most_rows(below.apply(i)) for i in range(below.size()))])

    assert 0 < most_rows(found._jdf.queryExecution().executedPlan()) < 200 * 300 / 10


def test_names_that_share_articles_match_a_plain_count(spark):
    """Made-up edits: everyone edits page 0, most edit page 1, a few rows lack a page id or a name."""
    rng = random.Random(4)
    edits = {(f"Made up {i}", page) for i in range(30) for page in [0, *[1] * (i % 4 > 0), *rng.choices(range(2, 25), k=i % 7)]}
    edits |= {(f"Made up {i}", None) for i in range(3)} | {(None, page) for page in range(3)} | {("Made up alone", 30)}
    rows = [(0, page, [(1, 1, (name, 5, None), (1,))] * 2) for name, page in edits]
    history = spark.createDataFrame(rows, """h_namespace long, h_id long, h_revisions array<struct<r_id: long, r_timestamp: long,
        r_contributor: struct<r_username: string, r_contributor_id: long, r_contributor_ip: string>, r_text: struct<r_text_bytes: long>>>""")
    pages = {}
    for name, page in edits:
        if name is not None and page is not None:
            pages.setdefault(name, set()).add(page)
    for min_shared in (1, 2, 3, 4):
        want = sorted((a, b, len(pages[a] & pages[b])) for a in pages for b in pages
                      if a < b and len(pages[a] & pages[b]) >= min_shared)
        assert sorted(map(tuple, co_editor_pairs(history, min_shared).collect())) == want


def test_names_that_share_articles_take_one_scan(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = co_editor_pairs(spark.read.parquet(f"{data_dir('sf0.001')}/wiki_history.parquet"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("FileScan") == 1
