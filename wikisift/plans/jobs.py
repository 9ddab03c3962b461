"""Jobs over a data folder: each reads the named tables below data_dir and
returns its result as a DataFrame.

Jobs that ingest or merge write their tables below the shared work folder
(spark.checkpoint.dir) unless given an output folder, and return rows read
back from what they wrote. Parameters that a job needs (a subject title, a
tier size) have defaults; the default subject is the title asked most often
in the expert_requests table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wikisift import catalog
from wikisift.config import fresh_path
from wikisift.functions.text import drop_invalid_utf8
from wikisift.functions.titles import normalize_subject
from wikisift.operators import activity, bursts, closeness, cores, experts, graph, learning, links as link_ops, quality
from wikisift.operators import panel, redirects as redirect_ops, revisions, sketches, suggestions, topics
from wikisift.plans import ingest, snapshots
from wikisift.schemas import HISTORY, PAGELINKS
from wikisift.sources import history_dump, lake, pagelinks_dump
from wikisift.streaming import alerts, jobs as streaming

DEFAULT_HISTORY_TIER_PAGES = 100
DEFAULT_LINKS_TIER_STATEMENTS = 10


def most_requested_title(spark: SparkSession, data_dir: str) -> str:
    """The subject asked most often in expert_requests (ties: smallest
    title). One value comes back to the driver."""
    reqs = catalog.expert_requests(spark, data_dir)
    row = reqs.groupBy(normalize_subject("title").alias("t")).agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.desc("n"), F.asc("t")).select("t").first()
    return row[0] if row else ""


def _title(spark: SparkSession, data_dir: str, title: str | None) -> str:
    return most_requested_title(spark, data_dir) if title is None else title


def _hist(spark, data_dir):
    return catalog.wiki_history(spark, data_dir)


def _links(spark, data_dir):
    return catalog.wiki_links(spark, data_dir)


# ------------------------------------------------------------------ ingest

def ingest_history_dump(spark: SparkSession, data_dir: str, out: str | None = None,
                        records_per_file: int = lake.DEFAULT_RECORDS_PER_FILE, resume: bool = False) -> DataFrame:
    """Parse history_xml into a nested master history table (and a quarantine
    of bad chunks); return its rows flat, one per revision. An existing table
    in out is an error; resume goes on with a stopped ingest of the same files."""
    out = out or fresh_path(spark, "ingest-history")
    paths = ingest.ingest_history(catalog.history_xml(spark, data_dir), out,
                                  records_per_file=records_per_file, resume=resume)
    return revisions.flat_history(lake.scan_history_path(spark, paths["history"]))


def ingest_pagelinks_dump(spark: SparkSession, data_dir: str, out: str | None = None,
                          lossless: bool = False,
                          records_per_file: int = lake.DEFAULT_RECORDS_PER_FILE, resume: bool = False) -> DataFrame:
    """Parse links_sql into the master link table (and a quarantine of bad
    statements); return the stored links. For resume see ingest_history_dump."""
    out = out or fresh_path(spark, "ingest-pagelinks")
    paths = ingest.ingest_pagelinks(catalog.links_sql(spark, data_dir), out, lossless=lossless,
                                    records_per_file=records_per_file, resume=resume)
    return lake.scan_pagelinks_path(spark, paths["pagelinks"])


def ingest_pagelinks_dump_lossless(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """As ingest_pagelinks_dump, unescaping titles losslessly."""
    return ingest_pagelinks_dump(spark, data_dir, out, lossless=True)


def build_history_test_tier(spark: SparkSession, data_dir: str, n: int = DEFAULT_HISTORY_TIER_PAGES,
                            root: str | None = None) -> DataFrame:
    """Write the history test tier from the first n good page chunks; return
    its rows flat."""
    root = root or fresh_path(spark, "lake")
    ingest.build_history_test_tier(catalog.history_xml(spark, data_dir), n, root)
    return revisions.flat_history(lake.scan_history(spark, root, "test"))


def build_links_test_tier(spark: SparkSession, data_dir: str, n: int = DEFAULT_LINKS_TIER_STATEMENTS,
                          root: str | None = None) -> DataFrame:
    """Write the link test tier from the first n pagelinks statements; return it."""
    root = root or fresh_path(spark, "lake")
    ingest.build_links_test_tier(catalog.links_sql(spark, data_dir), n, root)
    return lake.scan_pagelinks(spark, root, "test")


def upsert_history_snapshot(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the dump's pages into the master history by page id, write the
    merged table to a new folder (an existing one is an error), and return its
    rows flat."""
    out = out or fresh_path(spark, "history-merged")
    dump = lake.kept(history_dump.read_history_dump(catalog.history_xml(spark, data_dir)), "dump-pages")
    merged = snapshots.merge_history(_hist(spark, data_dir), dump)
    lake.write_history(merged, out)
    return revisions.flat_history(lake.scan_history_path(spark, out))


def upsert_pagelinks_snapshot(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Replace the master links of every source page found in the link dump,
    write the merged table to a new folder (an existing one is an error) and
    return it."""
    out = out or fresh_path(spark, "pagelinks-merged")
    dump = lake.kept(pagelinks_dump.read_pagelinks_dump(catalog.links_sql(spark, data_dir)), "dump-links")
    merged = snapshots.merge_pagelinks(_links(spark, data_dir), dump)
    lake.write_pagelinks(merged, out)
    return lake.scan_pagelinks_path(spark, out)


def history_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added, kept and common pages between the master and the dump."""
    dump = history_dump.read_history_dump(catalog.history_xml(spark, data_dir))
    return snapshots.history_diff(_hist(spark, data_dir), dump)


def stream_history_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Streaming, restartable ingest of history_xml; rows returned flat."""
    out = out or fresh_path(spark, "stream-history")
    paths = streaming.stream_history_ingest(spark, f"{data_dir.rstrip('/')}/history_xml.parquet", out)
    return streaming.streamed_flat_history(spark, paths["history"])


def stream_pagelinks_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Streaming, restartable ingest of links_sql."""
    out = out or fresh_path(spark, "stream-pagelinks")
    paths = streaming.stream_pagelinks_ingest(spark, f"{data_dir.rstrip('/')}/links_sql.parquet", out)
    return spark.read.parquet(paths["pagelinks"]).drop("batch_id")


def stream_hourly_edit_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Streaming count of dump revisions per UTC hour."""
    out = out or fresh_path(spark, "stream-hourly")
    return streaming.stream_hourly_edit_counts(spark, f"{data_dir.rstrip('/')}/history_xml.parquet", out)


def stream_contributor_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Streaming leaderboard of human revisions per name over the dump."""
    out = out or fresh_path(spark, "stream-contributors")
    return streaming.stream_contributor_counts(spark, f"{data_dir.rstrip('/')}/history_xml.parquet", out)


def stream_expert_alerts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Alerts to the experts on an article about others' new revisions in history_xml."""
    out = out or fresh_path(spark, "stream-alerts")
    return alerts.stream_expert_alerts(spark, f"{data_dir.rstrip('/')}/history_xml.parquet", _hist(spark, data_dir), out)


# ------------------------------------------------------------- scans, views

def scan_history(spark: SparkSession, data_dir: str, tier: str = "full") -> DataFrame:
    """The stored history table, schema-checked, rows flat. The test tier is
    the one that build_history_test_tier writes with data_dir as its root."""
    if lake.check_tier(tier) == "test":
        return revisions.flat_history(lake.scan_history(spark, data_dir, tier))
    return revisions.flat_history(lake.validated(_hist(spark, data_dir), HISTORY, "history"))


def scan_pagelinks(spark: SparkSession, data_dir: str, tier: str = "full") -> DataFrame:
    """The stored link table, schema-checked; for the test tier see scan_history."""
    if lake.check_tier(tier) == "test":
        return lake.scan_pagelinks(spark, data_dir, tier)
    return lake.validated(_links(spark, data_dir), PAGELINKS, "pagelinks")


def article_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article rows of the history, flat."""
    return revisions.flat_history(revisions.article_pages(_hist(spark, data_dir)))


def flatten_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.flatten_revisions(_hist(spark, data_dir))


def human_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.human_revisions(revisions.article_pages(_hist(spark, data_dir)))


def article_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.article_links(_links(spark, data_dir))


def count_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.count_pages(_hist(spark, data_dir))


def revision_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.revision_count(_hist(spark, data_dir))


def preview_pages(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return revisions.preview_pages(_hist(spark, data_dir), n).drop("h_id")


def inspect_history(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return revisions.inspect_history(_hist(spark, data_dir), n)


# -------------------------------------------------------------- dump text

def explode_insert_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagelinks_dump.explode_insert_tuples(catalog.links_sql(spark, data_dir))


def normalize_link_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagelinks_dump.normalized_link_titles(catalog.links_sql(spark, data_dir))


def drop_invalid_utf8_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dump line decoded, invalid UTF-8 bytes deleted."""
    lines = catalog.links_sql(spark, data_dir)
    return lines.select("line_no", drop_invalid_utf8("line").alias("text"))


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_dump.dump_epoch_seconds(catalog.history_xml(spark, data_dir))


def fill_revision_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_dump.dump_revision_defaults(catalog.history_xml(spark, data_dir))


def redirect_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redirect pages of the history dump with their target title, and
    whether that target is an article of the dump or of the master history
    (a redirect whose target is missing is broken)."""
    parsed = history_dump.parse_chunks(catalog.history_xml(spark, data_dir)).withColumn("p", F.col("p").dropFields("revision"))
    parsed = lake.kept(parsed, "parsed-pages")
    redirects = history_dump.redirect_pages(parsed)
    dump_titles = parsed.where("reason IS NULL").select(F.col("p.title").alias("h_title"), F.col("p.ns").alias("h_namespace")) \
        .where(F.col("h_namespace") == 0).select("h_title")
    master_titles = revisions.article_pages(_hist(spark, data_dir)).select("h_title")
    titles = dump_titles.unionByName(master_titles).distinct()
    return redirects.join(titles.withColumn("found", F.lit(True)),
                          redirects["target_title"] == titles["h_title"], "left") \
        .select(redirects["h_id"], redirects["h_title"], "h_namespace", "target_title",
                F.coalesce(F.col("found"), F.lit(False)).alias("target_exists"))


def invalid_history_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_dump.bad_history_chunks(catalog.history_xml(spark, data_dir))


def invalid_link_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagelinks_dump.invalid_link_statements(catalog.links_sql(spark, data_dir))


def normalize_subject_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's typed title as the subject title used for matching."""
    return experts.normalized_requests(catalog.expert_requests(spark, data_dir))


# ---------------------------------------------------------------- experts

def find_subject(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    title = _title(spark, data_dir, title)
    return experts.find_subject(_hist(spark, data_dir), title)


def inbound_links(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    title = _title(spark, data_dir, title)
    subject = experts.find_subject(_hist(spark, data_dir), title)
    return link_ops.inbound_links(_links(spark, data_dir), subject)


def outbound_links(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    title = _title(spark, data_dir, title)
    subject = experts.find_subject(_hist(spark, data_dir), title)
    return link_ops.outbound_links(_links(spark, data_dir), subject)


def inbound_page_revisions(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    title = _title(spark, data_dir, title)
    return experts.inbound_page_revisions(_hist(spark, data_dir), _links(spark, data_dir), title)


def outbound_page_revisions(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    title = _title(spark, data_dir, title)
    return experts.outbound_page_revisions(_hist(spark, data_dir), _links(spark, data_dir), title)


def subject_neighbourhood(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    title = _title(spark, data_dir, title)
    return experts.subject_neighbourhood(_hist(spark, data_dir), _links(spark, data_dir), title)


def find_experts(spark: SparkSession, data_dir: str, title: str | None = None, k: int = 3) -> DataFrame:
    """Top-k human contributors over the subject and its one-hop neighbours.
    Prints the subject's page id and title."""
    title = _title(spark, data_dir, title)
    hist, lnk = _hist(spark, data_dir), _links(spark, data_dir)
    subject = experts.find_subject(hist, title).first()
    if subject is not None:
        print(f"Page Id: {subject['pid']}, Title: {subject['ptitle']}")
    return experts.find_experts(hist, lnk, title, k)


def rank_contributors(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    title = _title(spark, data_dir, title)
    return experts.subject_ranking(_hist(spark, data_dir), _links(spark, data_dir), title)


def count_by_contributor(spark: SparkSession, data_dir: str) -> DataFrame:
    return experts.count_by_contributor(human_revisions(spark, data_dir))


def top_contributors(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return experts.top_contributors(count_by_contributor(spark, data_dir), k)


def find_experts_batch(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return experts.find_experts_batch(_hist(spark, data_dir), _links(spark, data_dir),
                                      catalog.expert_requests(spark, data_dir), k)


def experts_from_dumps(spark: SparkSession, data_dir: str, tier: str = "full", k: int = 3,
                       root: str | None = None) -> DataFrame:
    """Answer every request from the newer raw dumps alone: load both into one folder of
    root, then run the expert search on the tables read back from it. The test tier
    holds the pages and statements that the two test-tier jobs keep."""
    root = root or fresh_path(spark, "lake")
    ingest.fill_shared_tier(catalog.history_xml(spark, data_dir), catalog.links_sql(spark, data_dir), root, tier,
                            DEFAULT_HISTORY_TIER_PAGES, DEFAULT_LINKS_TIER_STATEMENTS)
    return experts.find_experts_batch(lake.scan_shared(spark, root, tier, "revisions"),
                                      lake.scan_shared(spark, root, tier, "pagelinks"),
                                      catalog.expert_requests(spark, data_dir), k)


def recent_experts_batch(spark: SparkSession, data_dir: str, months: int = 12,
                         k: int = 3) -> DataFrame:
    return experts.recent_experts_batch(_hist(spark, data_dir), _links(spark, data_dir),
                                        catalog.expert_requests(spark, data_dir), months, k)


def resolve_requests_leniently(spark: SparkSession, data_dir: str) -> DataFrame:
    return experts.resolve_requests_leniently(_hist(spark, data_dir), catalog.expert_requests(spark, data_dir))


def find_experts_batch_lenient(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return experts.find_experts_batch_lenient(_hist(spark, data_dir), _links(spark, data_dir),
                                              catalog.expert_requests(spark, data_dir), k)


def experts_all_articles(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return experts.experts_all_articles(_hist(spark, data_dir), _links(spark, data_dir), k)


def experts_per_article(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return experts.experts_per_article(_hist(spark, data_dir), k)


def expert_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """The foremost expert on each article at any time."""
    return experts.expert_succession(_hist(spark, data_dir))


def suggest_titles(spark: SparkSession, data_dir: str, k: int = 3, max_edits: int = 2) -> DataFrame:
    """The articles that misspelt requests and red links probably mean."""
    return suggestions.suggest_titles(_hist(spark, data_dir), _links(spark, data_dir),
                                      catalog.expert_requests(spark, data_dir), k, max_edits)


def expert_leaderboard(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return experts.expert_leaderboard(_hist(spark, data_dir), k)


def resolve_expert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return experts.resolve_expert_requests(_hist(spark, data_dir), catalog.expert_requests(spark, data_dir))


def namespace_subject_search(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Experts for requested subjects of any namespace, user and project pages included."""
    return experts.experts_in_any_namespace(_hist(spark, data_dir), _links(spark, data_dir),
                                            catalog.table(spark, data_dir, "subject_requests"), k)


def subject_redirects(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Experts for requested subjects, redirect pages followed to their article."""
    return redirect_ops.experts_behind_redirects(
        _hist(spark, data_dir), _links(spark, data_dir), catalog.table(spark, data_dir, "wiki_redirects"),
        catalog.table(spark, data_dir, "subject_requests"), k)


def redirect_free_links(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the article links with redirects folded into their targets to a new
    folder (an existing one is an error) and return them."""
    out = out or fresh_path(spark, "redirect-free-links")
    lake.write_pagelinks(redirect_ops.redirect_free_links(
        _hist(spark, data_dir), _links(spark, data_dir), catalog.table(spark, data_dir, "wiki_redirects")), out)
    return lake.scan_pagelinks_path(spark, out)


def expert_changes_after_merge(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Whose place among the experts on an article changes once the newer dumps are
    merged into the master. Pages stored twice count once on both sides."""
    hist, links = _hist(spark, data_dir), _links(spark, data_dir)
    new_hist, new_links = fresh_path(spark, "history-merged"), fresh_path(spark, "pagelinks-merged")
    upsert_history_snapshot(spark, data_dir, new_hist)
    merged_links = upsert_pagelinks_snapshot(spark, data_dir, new_links)
    once = revisions.with_revision_fields(hist, "r_contributor").dropDuplicates(["h_id"])
    return experts.expert_changes(experts.experts_all_articles(once, links, k), experts.experts_all_articles(
        lake.scan_history_path(spark, new_hist), merged_links, k))


# ---------------------------------------------------------------- activity

def edit_sessions(spark: SparkSession, data_dir: str, gap: int = 3600) -> DataFrame:
    """The work sessions of every human contributor."""
    return activity.edit_sessions(_hist(spark, data_dir), gap)


def edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods of every article's life and which of them are bursts of editing."""
    return bursts.edit_bursts(_hist(spark, data_dir))


def mutual_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of people who undid each other's revisions on an article."""
    return quality.mutual_reverts(_hist(spark, data_dir))


def contributor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.contributor_summary(_hist(spark, data_dir))


def page_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.page_activity_summary(_hist(spark, data_dir))


def monthly_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_edit_counts(_hist(spark, data_dir))


def newcomers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.newcomers_by_month(_hist(spark, data_dir))


def latest_revision_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.latest_revision_per_page(_hist(spark, data_dir))


def pages_by_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.pages_by_namespace(_hist(spark, data_dir))


def duplicate_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.duplicate_page_records(_hist(spark, data_dir))


def co_editor_pairs(spark: SparkSession, data_dir: str, min_shared: int = 2) -> DataFrame:
    return activity.co_editor_pairs(_hist(spark, data_dir), min_shared)


def identity_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.identity_reverts(_hist(spark, data_dir))


def revision_size_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.revision_size_delta(_hist(spark, data_dir))


def broken_parent_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.broken_parent_chains(_hist(spark, data_dir))


def out_of_order_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.out_of_order_revisions(_hist(spark, data_dir))


# ------------------------------------------------------------------ links

def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.link_degrees(_hist(spark, data_dir), _links(spark, data_dir))


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.wanted_pages(_hist(spark, data_dir), _links(spark, data_dir))


def orphan_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.orphan_articles(_hist(spark, data_dir), _links(spark, data_dir))


def dead_end_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.dead_end_articles(_hist(spark, data_dir), _links(spark, data_dir))


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.reciprocal_links(_hist(spark, data_dir), _links(spark, data_dir))


def resolve_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.resolve_link_targets(_hist(spark, data_dir), _links(spark, data_dir))


def related_articles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The articles most often linked together with each article."""
    return link_ops.related_articles(_hist(spark, data_dir), _links(spark, data_dir), k)


def duplicate_link_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.duplicate_link_rows(_links(spark, data_dir))


def links_by_namespace_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.links_by_namespace_pair(_links(spark, data_dir))


def article_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pagerank(_hist(spark, data_dir), _links(spark, data_dir))


def article_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.connected_components(_hist(spark, data_dir), _links(spark, data_dir))


def topic_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic of every article and the topic's foremost contributors."""
    return topics.topic_experts(_hist(spark, data_dir), _links(spark, data_dir))


def article_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each article lies in the dense core of the link graph."""
    return cores.article_cores(_hist(spark, data_dir), _links(spark, data_dir))


def closest_experts(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The experts of every request, weighed by how close their articles are to it."""
    return closeness.closest_experts(_hist(spark, data_dir), _links(spark, data_dir), catalog.expert_requests(spark, data_dir), k)


def expert_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """A small panel of contributors with an expert on every article."""
    return panel.expert_panel(_hist(spark, data_dir))


def link_distance_from_subject(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    title = _title(spark, data_dir, title)
    return graph.link_distances(_hist(spark, data_dir), _links(spark, data_dir), title)


# ------------------------------------------------------ sketches, learning

def approx_distinct_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_editors(_hist(spark, data_dir))


def approx_top_contributors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return sketches.approx_top_contributors(_hist(spark, data_dir), k)


def approx_revision_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_revision_size_quantiles(_hist(spark, data_dir))


def similar_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.similar_contributors(_hist(spark, data_dir))


def bot_account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.bot_account_classifier(_hist(spark, data_dir))


def expert_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.expert_recommender(_hist(spark, data_dir), _links(spark, data_dir))
