"""Each job's result equals the DuckDB statement that states what it returns,
on the small tables and on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from wikisift.operators import activity, experts, links, quality, redirects, revisions
from wikisift.plans import jobs

CASES = {
    "scan_history": (jobs.scan_history, revisions.SCAN_HISTORY_SQL),
    "scan_pagelinks": (jobs.scan_pagelinks, links.SCAN_PAGELINKS_SQL),
    "article_pages": (jobs.article_pages, revisions.ARTICLE_PAGES_SQL),
    "flatten_revisions": (jobs.flatten_revisions, revisions.FLATTEN_REVISIONS_SQL),
    "human_revisions": (jobs.human_revisions, revisions.HUMAN_REVISIONS_SQL),
    "count_pages": (jobs.count_pages, revisions.COUNT_PAGES_SQL),
    "revision_count": (jobs.revision_count, revisions.REVISION_COUNT_SQL),
    "preview_pages": (jobs.preview_pages, revisions.PREVIEW_PAGES_SQL),
    "inspect_history": (jobs.inspect_history, revisions.INSPECT_HISTORY_SQL),
    "find_subject": (jobs.find_subject, experts.FIND_SUBJECT_SQL),
    "inbound_links": (jobs.inbound_links, experts.INBOUND_LINKS_SQL),
    "outbound_links": (jobs.outbound_links, experts.OUTBOUND_LINKS_SQL),
    "subject_neighbourhood": (jobs.subject_neighbourhood, experts.SUBJECT_NEIGHBOURHOOD_SQL),
    "inbound_page_revisions": (jobs.inbound_page_revisions, experts.INBOUND_PAGE_REVISIONS_SQL),
    "outbound_page_revisions": (jobs.outbound_page_revisions, experts.OUTBOUND_PAGE_REVISIONS_SQL),
    "find_experts": (jobs.find_experts, experts.FIND_EXPERTS_SQL),
    "rank_contributors": (jobs.rank_contributors, experts.RANK_CONTRIBUTORS_SQL),
    "count_by_contributor": (jobs.count_by_contributor, experts.COUNT_BY_CONTRIBUTOR_SQL),
    "top_contributors": (jobs.top_contributors, experts.TOP_CONTRIBUTORS_SQL),
    "experts_all_articles": (jobs.experts_all_articles, experts.EXPERTS_ALL_ARTICLES_SQL),
    "find_experts_batch": (jobs.find_experts_batch, experts.FIND_EXPERTS_BATCH_SQL),
    "recent_experts_batch": (jobs.recent_experts_batch, experts.RECENT_EXPERTS_BATCH_SQL),
    "resolve_requests_leniently": (jobs.resolve_requests_leniently, experts.RESOLVE_REQUESTS_LENIENTLY_SQL),
    "find_experts_batch_lenient": (jobs.find_experts_batch_lenient, experts.FIND_EXPERTS_BATCH_LENIENT_SQL),
    "experts_per_article": (jobs.experts_per_article, experts.EXPERTS_PER_ARTICLE_SQL),
    "expert_leaderboard": (jobs.expert_leaderboard, experts.EXPERT_LEADERBOARD_SQL),
    "expert_succession": (jobs.expert_succession, experts.EXPERT_SUCCESSION_SQL),
    "normalize_subject": (jobs.normalize_subject_requests, experts.NORMALIZE_SUBJECT_SQL),
    "resolve_expert_requests": (jobs.resolve_expert_requests, experts.RESOLVE_EXPERT_REQUESTS_SQL),
    "article_links": (jobs.article_links, links.ARTICLE_LINKS_SQL),
    "resolve_link_targets": (jobs.resolve_link_targets, links.RESOLVE_LINK_TARGETS_SQL),
    "link_degrees": (jobs.link_degrees, links.LINK_DEGREES_SQL),
    "wanted_pages": (jobs.wanted_pages, links.WANTED_PAGES_SQL),
    "orphan_articles": (jobs.orphan_articles, links.ORPHAN_ARTICLES_SQL),
    "dead_end_articles": (jobs.dead_end_articles, links.DEAD_END_ARTICLES_SQL),
    "reciprocal_links": (jobs.reciprocal_links, links.RECIPROCAL_LINKS_SQL),
    "duplicate_link_rows": (jobs.duplicate_link_rows, links.DUPLICATE_LINK_ROWS_SQL),
    "links_by_namespace_pair": (jobs.links_by_namespace_pair, links.LINKS_BY_NAMESPACE_PAIR_SQL),
    "contributor_summary": (jobs.contributor_summary, activity.CONTRIBUTOR_SUMMARY_SQL),
    "monthly_edit_counts": (jobs.monthly_edit_counts, activity.MONTHLY_EDIT_COUNTS_SQL),
    "newcomers_by_month": (jobs.newcomers_by_month, activity.NEWCOMERS_BY_MONTH_SQL),
    "page_activity_summary": (jobs.page_activity_summary, activity.PAGE_ACTIVITY_SUMMARY_SQL),
    "latest_revision_per_page": (jobs.latest_revision_per_page, activity.LATEST_REVISION_PER_PAGE_SQL),
    "pages_by_namespace": (jobs.pages_by_namespace, activity.PAGES_BY_NAMESPACE_SQL),
    "duplicate_page_records": (jobs.duplicate_page_records, activity.DUPLICATE_PAGE_RECORDS_SQL),
    "co_editor_pairs": (jobs.co_editor_pairs, activity.CO_EDITOR_PAIRS_SQL),
    "revision_size_delta": (jobs.revision_size_delta, quality.REVISION_SIZE_DELTA_SQL),
    "broken_parent_chains": (jobs.broken_parent_chains, quality.BROKEN_PARENT_CHAINS_SQL),
    "out_of_order_revisions": (jobs.out_of_order_revisions, quality.OUT_OF_ORDER_REVISIONS_SQL),
    "identity_reverts": (jobs.identity_reverts, quality.IDENTITY_REVERTS_SQL),
    "namespace_subject_search": (jobs.namespace_subject_search, experts.EXPERTS_IN_ANY_NAMESPACE_SQL),
    "subject_redirects": (jobs.subject_redirects, redirects.SUBJECT_REDIRECTS_SQL),
    "redirect_free_links": (jobs.redirect_free_links, redirects.REDIRECT_FREE_LINKS_SQL),
    "edit_sessions": (jobs.edit_sessions, activity.EDIT_SESSIONS_SQL),
    "mutual_reverts": (jobs.mutual_reverts, quality.MUTUAL_REVERTS_SQL),
    "related_articles": (jobs.related_articles, links.RELATED_ARTICLES_SQL),
}

ORDERED = {"preview_pages", "inspect_history", "find_experts", "top_contributors"}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, dataset):
    job, sql = CASES[name]
    folder = data_dir(dataset)
    got = job(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=name in ORDERED)


def test_lenient_resolution_rules(spark):
    """Made-up titles and requests for the test: exact match beats the
    first-letter rule, which beats case folding, which beats a talk-page
    title's article; ties go to the smallest title; other namespaces, unknown
    titles and prefixes that no talk page uses stay unresolved."""
    from datetime import datetime, timezone

    from wikisift.operators.experts import resolve_requests_leniently
    from wikisift.schemas import HISTORY
    pages = [("Mama", 0, 1), ("MAMA", 0, 2), ("Mama X", 0, 3), ("MAMA X", 0, 4),
             ("Élan", 0, 5), ("Talk", 1, 6), ("Mama", 0, 7), ("Discussion:Élan", 1, 8),
             ("Discussion:Zed", 0, 9)]
    history = spark.createDataFrame([(t, ns, i, []) for t, ns, i in pages], HISTORY)
    when = datetime(2020, 1, 1, tzinfo=timezone.utc)
    typed = ["Mama", "mama", "mAMA", "mama_x", "élan", "talk", "nothing", "MAMA",
             "Discussion:mama", "Discussion:Mama_X", "Other:Mama", "discussion:zed", "Discussion:Zed"]
    requests = spark.createDataFrame([(i, t, when) for i, t in enumerate(typed)],
                                     "request_id long, title string, requested_at timestamp")
    got = {r.request_id: (r.page_id, r.page_title, r.matched_by)
           for r in resolve_requests_leniently(history, requests).collect()}
    assert got == {
        0: (1, "Mama", "exact"),
        1: (1, "Mama", "first_letter"),
        2: (2, "MAMA", "first_letter"),
        3: (4, "MAMA X", "case_folded"),
        4: (5, "Élan", "first_letter"),
        5: (None, None, None),
        6: (None, None, None),
        7: (2, "MAMA", "exact"),
        8: (1, "Mama", "talk_article"),
        9: (3, "Mama X", "talk_article"),
        10: (None, None, None),
        11: (9, "Discussion:Zed", "case_folded"),
        12: (9, "Discussion:Zed", "exact"),
    }


def test_recent_experts_window_edges(spark):
    """Made-up revisions for the test, placed on the edges of the month
    window: the request's own month is left out, the month twelve months
    before it is counted, the thirteenth is not; bots never count."""
    from datetime import datetime, timezone

    from wikisift.operators.experts import recent_experts_batch
    from wikisift.schemas import HISTORY, PAGELINKS

    def ts(*parts):
        return int(datetime(*parts, tzinfo=timezone.utc).timestamp())

    edits = {1: [("Alice", ts(2020, 5, 31, 23, 59, 59))] * 2
             + [("Carol", ts(2019, 5, 31, 23, 59, 59))] * 5
             + [("Dave", ts(2020, 6, 1))] * 5
             + [("Helperbot", ts(2020, 3, 1))] * 9,
             2: [("Bob", ts(2019, 6, 1))]}
    rid = iter(range(1, 100))
    rows = [(title, 0, pid, [(next(rid), -911, t, (name, 7, None), None, None, "wikitext",
                              "text/x-wiki", (1, 10), None) for name, t in edits[pid]])
            for title, pid in [("Subject", 1), ("Neighbour", 2)]]
    history = spark.createDataFrame(rows, HISTORY)
    links = spark.createDataFrame([(1, 0, "Neighbour", 0)], PAGELINKS)
    requests = spark.createDataFrame(
        [(1, "Subject", datetime(2020, 6, 15, tzinfo=timezone.utc)),
         (2, "Subject", datetime(2020, 6, 20, tzinfo=timezone.utc)),
         (3, "Subject", datetime(2019, 6, 10, tzinfo=timezone.utc)),
         (4, "Unknown", datetime(2020, 6, 15, tzinfo=timezone.utc))],
        "request_id long, title string, requested_at timestamp")
    got = sorted(tuple(r) for r in recent_experts_batch(history, links, requests).collect())
    assert got == [(1, 1, "Alice", 2), (1, 2, "Bob", 1),
                   (2, 1, "Alice", 2), (2, 2, "Bob", 1),
                   (3, 1, "Carol", 5)]
