"""Activity profiles of contributors, pages and months.

Per-page values are computed on the stored page row with array functions
(the whole page is one row, so nothing is shuffled to compute them) and
identical copies of a page are folded afterwards on the narrow result.
Per-revision questions unnest only the few revision leaves they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wikisift.functions.contributors import contributor_kind, is_human, is_human_name
from wikisift.functions.timefmt import month_of
from wikisift.operators.hubs import join_in_cells
from wikisift.operators.revisions import article_pages, page_copies, with_revision_fields


def revision_leaves(history: DataFrame) -> DataFrame:
    """(h_namespace, h_id, r_id, r_timestamp, r_username, r_contributor_id,
    r_contributor_ip, r_text_bytes), one row per stored revision."""
    z = F.arrays_zip(
        F.col("h_revisions.r_id").alias("r_id"),
        F.col("h_revisions.r_timestamp").alias("r_timestamp"),
        F.col("h_revisions.r_contributor").alias("c"),
        F.col("h_revisions.r_text.r_text_bytes").alias("r_text_bytes"))
    return history.select("h_namespace", "h_id", F.explode(z).alias("z")).select(
        "h_namespace", "h_id", F.col("z.r_id").alias("r_id"),
        F.col("z.r_timestamp").alias("r_timestamp"),
        F.col("z.c.r_username").alias("r_username"),
        F.col("z.c.r_contributor_id").alias("r_contributor_id"),
        F.col("z.c.r_contributor_ip").alias("r_contributor_ip"),
        F.col("z.r_text_bytes").alias("r_text_bytes"))


def contributor_summary(history: DataFrame) -> DataFrame:
    """(contributor, n_revisions, n_pages, first_ts, last_ts, is_human) per
    name, all namespaces, each (h_id, r_id) once.

    Revisions are first counted per (page, name), which the page's own task
    does before anything moves, then divided by the page's copies and rolled
    up per name with map-side partial sums."""
    per_page = revision_leaves(history).groupBy("h_id", "r_username").agg(
        F.count(F.lit(1)).alias("n"), F.min("r_timestamp").alias("lo"),
        F.max("r_timestamp").alias("hi")).join(page_copies(history), "h_id").withColumn("n", F.expr("n div copies"))
    return per_page.groupBy(F.col("r_username").alias("contributor")).agg(
        F.sum("n").cast("bigint").alias("n_revisions"),
        F.count(F.lit(1)).alias("n_pages"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"),
    ).withColumn("is_human", is_human_name("contributor"))


def page_activity_summary(history: DataFrame) -> DataFrame:
    """Per page: revisions, human revisions, distinct human editors, first
    and last edit time, and the size after the latest revision (largest
    timestamp, then largest r_id). Array functions on the page row; the
    narrow result is folded per h_id."""
    history = with_revision_fields(history, "r_id", "r_timestamp", "r_contributor", "r_text")
    revs = F.col("h_revisions")
    human = F.filter(revs, lambda r: is_human(r["r_contributor"]["r_username"],
                                              r["r_contributor"]["r_contributor_id"]))
    latest = F.array_max(F.transform(revs, lambda r: F.struct(
        r["r_timestamp"].alias("ts"), r["r_id"].alias("id"), r["r_text"]["r_text_bytes"].alias("b"))))
    per_row = history.select(
        "h_id", "h_title", "h_namespace",
        F.size(revs).cast("bigint").alias("n_revisions"),
        F.size(human).cast("bigint").alias("n_human"),
        F.size(F.array_distinct(F.transform(human, lambda r: r["r_contributor"]["r_username"])))
        .cast("bigint").alias("n_editors"),
        F.array_min(F.transform(revs, lambda r: r["r_timestamp"])).alias("first_ts"),
        F.array_max(F.transform(revs, lambda r: r["r_timestamp"])).alias("last_ts"),
        latest["b"].alias("last_bytes"))
    return per_row.dropDuplicates(["h_id"])


def latest_revision_per_page(history: DataFrame) -> DataFrame:
    """(h_id, r_id, r_timestamp, contributor, r_text_bytes) of each page's
    revision with the largest timestamp, then largest r_id."""
    history = with_revision_fields(history, "r_id", "r_timestamp", "r_contributor", "r_text")
    latest = F.array_max(F.transform("h_revisions", lambda r: F.struct(
        r["r_timestamp"].alias("ts"), r["r_id"].alias("id"),
        r["r_contributor"]["r_username"].alias("u"), r["r_text"]["r_text_bytes"].alias("b"))))
    per_row = history.where(F.size("h_revisions") > 0).select("h_id", latest.alias("l"))
    return per_row.select("h_id", F.col("l.id").alias("r_id"), F.col("l.ts").alias("r_timestamp"),
                          F.col("l.u").alias("contributor"), F.col("l.b").alias("r_text_bytes")) \
        .dropDuplicates(["h_id"])


def monthly_edit_counts(history: DataFrame) -> DataFrame:
    """(month, kind, n_revisions): revisions per UTC month and kind of
    contributor (human, bot, anonymous, other), each (h_id, r_id) once.
    Counted per page first, then divided by the page's copies."""
    per_page = revision_leaves(history).groupBy(
        "h_id", month_of("r_timestamp").alias("month"),
        contributor_kind("r_username", "r_contributor_id", "r_contributor_ip").alias("kind"),
    ).agg(F.count(F.lit(1)).alias("n")).join(page_copies(history), "h_id")
    return per_page.groupBy("month", "kind").agg(F.sum(F.expr("n div copies")).alias("n_revisions"))


def newcomers_by_month(history: DataFrame) -> DataFrame:
    """(month, n_newcomers): human names by the UTC month of their first
    human revision. Copies do not change a minimum, so none are folded."""
    revs = revision_leaves(history).where(is_human("r_username", "r_contributor_id"))
    first = revs.groupBy("r_username").agg(F.min("r_timestamp").alias("ts"))
    return first.groupBy(month_of("ts").alias("month")).agg(F.count(F.lit(1)).alias("n_newcomers"))


def edit_sessions(history: DataFrame, gap: int = 3600) -> DataFrame:
    """(contributor, session_start, session_end, n_revisions, n_pages): each human
    name's revisions over all pages in order of time, cut where more than gap
    seconds pass between two.

    Gaps are found within each name's days, and carried on from day to day in a
    table of one row per name and day, so a name with a third of all edits is
    spread over many tasks and a session may last any time."""
    revs = revision_leaves(history).where(is_human("r_username", "r_contributor_id")) \
        .groupBy("h_id", F.col("r_username").alias("contributor"), F.col("r_timestamp").alias("ts")) \
        .agg(F.count(F.lit(1)).alias("n")).join(page_copies(history), "h_id") \
        .select("contributor", "h_id", "ts", F.expr("n div copies").alias("n"), F.floor(F.col("ts") / 86400).alias("day"))
    within = Window.partitionBy("contributor", "day").orderBy("ts")
    revs = revs.withColumn("since", F.col("ts") - F.lag("ts").over(within)) \
        .withColumn("start", F.max(F.when(F.col("since") > gap, F.col("ts"))).over(within))
    days = revs.groupBy("contributor", "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.max("start").alias("latest"))
    by_day = Window.partitionBy("contributor").orderBy("day")
    before = F.lag("last").over(by_day)
    opens = F.when(before.isNull() | (F.col("first") - before > gap), F.col("first"))
    days = days.withColumn("opens", opens).select("contributor", "day", F.coalesce("opens", F.max(
        F.greatest("opens", "latest")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))).alias("carried"))
    return revs.join(days, ["contributor", "day"]).withColumn("session_start", F.coalesce("start", "carried")) \
        .groupBy("contributor", "session_start", "h_id").agg(F.max("ts").alias("ts"), F.sum("n").alias("n")) \
        .groupBy("contributor", "session_start").agg(
            F.max("ts").alias("session_end"), F.sum("n").alias("n_revisions"), F.count(F.lit(1)).alias("n_pages"))


def pages_by_namespace(history: DataFrame) -> DataFrame:
    """(h_namespace, n_pages, n_rows, n_revisions) per namespace; revisions
    are summed over distinct pages. Folded per page first (narrow rows)."""
    per_page = history.groupBy("h_namespace", "h_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.size("h_revisions")).alias("size"))
    return per_page.groupBy("h_namespace").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.sum("size").cast("bigint").alias("n_revisions"))


def duplicate_page_records(history: DataFrame) -> DataFrame:
    """(h_id, h_title, n_rows) of pages stored in more than one row."""
    return history.groupBy("h_id").agg(F.min("h_title").alias("h_title"),
                                       F.count(F.lit(1)).alias("n_rows")) \
        .where(F.col("n_rows") > 1)


def editor_pages(history: DataFrame) -> DataFrame:
    """(name, page_id): distinct pairs of human name and article edited."""
    revs = revision_leaves(article_pages(history)).where(is_human("r_username", "r_contributor_id"))
    return revs.select(F.col("r_username").alias("name"), F.col("h_id").alias("page_id")).distinct()


def _names_that_meet(entries: DataFrame) -> DataFrame:
    """(name_a, name_b, page_id) for every two names listed under the same
    page_id, name_a < name_b. The pairs of a hub page are made by many tasks."""
    left = entries.select(F.col("name").alias("name_a"), "page_id")
    right = entries.select(F.col("name").alias("name_b"), "page_id")
    return join_in_cells(left, right, ["page_id"], "name_a", "name_b") \
        .where(F.col("name_a") < F.col("name_b")).select("name_a", "name_b", "page_id")


def co_editor_pairs(history: DataFrame, min_shared: int = 2) -> DataFrame:
    """(name_a, name_b, n_shared): pairs of human names that both edited at
    least min_shared distinct articles.

    Prefix filtering keeps hub pages out of pair generation: each name's top is the page
    with the most editors among its own. Two names that share two pages or more share
    one that is neither's top, so pairs are made from those pages only; a page edited by
    everyone is everyone's top and never produces pairs.

    That leaves one page to count. Either both names have the same top, or the top with
    fewer editors may be among the other name's pages, which is looked up per pair. (The
    top with more editors can't be: it would be the other's top as well.)"""
    # Joins need both columns; asked for here, one scan and one shuffle serve all of them.
    pairs = editor_pages(history).where("name IS NOT NULL AND page_id IS NOT NULL")
    if min_shared <= 1:
        return _names_that_meet(pairs).groupBy("name_a", "name_b") \
            .agg(F.count(F.lit(1)).alias("n_shared"))
    popularity = pairs.groupBy("page_id").agg(F.count(F.lit(1)).alias("editors"))
    tops = pairs.join(popularity, "page_id").groupBy("name").agg(F.max(F.struct("editors", "page_id")).alias("top"))
    others = pairs.join(tops, "name").where("page_id <> top.page_id").select(F.struct("name", "top").alias("name"), "page_id")
    # name is the one of the pair that may have edited page_id, the top of the other.
    top_a, top_b = F.col("name_a.top"), F.col("name_b.top")
    met = _names_that_meet(others).groupBy(
        F.when(top_a > top_b, F.col("name_a.name")).otherwise(F.col("name_b.name")).alias("name"),
        F.when(top_a > top_b, F.col("name_b.name")).otherwise(F.col("name_a.name")).alias("other"),
        F.when(top_a != top_b, F.least(top_a, top_b)["page_id"]).alias("page_id"),
    ).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared - 1)
    same_top = F.col("page_id").isNull()
    return met.join(pairs.withColumn("edited", F.lit(True)), ["name", "page_id"], "left").select(
        F.least("name", "other").alias("name_a"), F.greatest("name", "other").alias("name_b"),
        (F.col("n") + F.when(same_top | F.col("edited"), 1).otherwise(0)).alias("n_shared")) \
        .where(F.col("n_shared") >= min_shared)


# ------------------------------------------------ SQL stating the results
# DuckDB statements stating what the activity profiles return.

_PAGE_REVISIONS_CTE_SQL = """
revs AS (SELECT DISTINCT h_namespace, h_id, rev.r_id AS r_id, rev.r_timestamp AS ts,
                rev.r_contributor.r_username AS contributor,
                rev.r_contributor.r_contributor_id AS contributor_id,
                rev.r_contributor.r_contributor_ip AS ip, rev.r_text.r_text_bytes AS bytes
         FROM (SELECT h_namespace, h_id, unnest(h_revisions) AS rev FROM wiki_history))"""

_HUMAN_SQL = ("contributor_id <> -911 AND contributor <> 'No name' "
              "AND contributor <> 'script de conversion' AND lower(contributor) NOT LIKE '%bot%'")

CONTRIBUTOR_SUMMARY_SQL = f"""WITH {_PAGE_REVISIONS_CTE_SQL}
SELECT contributor, count(*) AS n_revisions, count(DISTINCT h_id) AS n_pages,
       min(ts) AS first_ts, max(ts) AS last_ts,
       COALESCE(contributor <> 'No name' AND contributor <> 'script de conversion'
                AND lower(contributor) NOT LIKE '%bot%', FALSE) AS is_human
FROM revs GROUP BY contributor"""

MONTHLY_EDIT_COUNTS_SQL = f"""WITH {_PAGE_REVISIONS_CTE_SQL}
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month,
       CASE WHEN ip IS NOT NULL THEN 'anonymous'
            WHEN {_HUMAN_SQL} THEN 'human'
            WHEN lower(contributor) LIKE '%bot%' THEN 'bot' ELSE 'other' END AS kind,
       count(*) AS n_revisions
FROM revs GROUP BY 1, 2"""

NEWCOMERS_BY_MONTH_SQL = f"""WITH {_PAGE_REVISIONS_CTE_SQL},
firsts AS (SELECT contributor, min(ts) AS ts FROM revs WHERE {_HUMAN_SQL} GROUP BY 1)
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month, count(*) AS n_newcomers
FROM firsts GROUP BY 1"""

PAGE_ACTIVITY_SUMMARY_SQL = f"""WITH
pages AS (SELECT h_id, any_value(h_title) AS h_title, any_value(h_namespace) AS h_namespace,
                 any_value(h_revisions) AS h_revisions FROM wiki_history GROUP BY h_id),
revs AS (SELECT h_id, rev.r_id AS r_id, rev.r_timestamp AS ts,
                rev.r_contributor.r_username AS contributor,
                rev.r_contributor.r_contributor_id AS contributor_id, rev.r_text.r_text_bytes AS bytes
         FROM (SELECT h_id, unnest(h_revisions) AS rev FROM pages)),
stats AS (SELECT h_id, count(*) FILTER (WHERE {_HUMAN_SQL}) AS n_human,
                 count(DISTINCT contributor) FILTER (WHERE {_HUMAN_SQL}) AS n_editors,
                 min(ts) AS first_ts, max(ts) AS last_ts,
                 arg_max(bytes, (ts, r_id)) AS last_bytes
          FROM revs GROUP BY h_id)
SELECT p.h_id, p.h_title, p.h_namespace, CAST(len(p.h_revisions) AS BIGINT) AS n_revisions,
       COALESCE(s.n_human, 0) AS n_human, COALESCE(s.n_editors, 0) AS n_editors,
       s.first_ts, s.last_ts, s.last_bytes
FROM pages p LEFT JOIN stats s ON s.h_id = p.h_id"""

LATEST_REVISION_PER_PAGE_SQL = f"""WITH {_PAGE_REVISIONS_CTE_SQL}
SELECT h_id, arg_max(r_id, (ts, r_id)) AS r_id, max(ts) AS r_timestamp,
       arg_max(contributor, (ts, r_id)) AS contributor, arg_max(bytes, (ts, r_id)) AS r_text_bytes
FROM revs GROUP BY h_id"""

PAGES_BY_NAMESPACE_SQL = """
WITH per_page AS (SELECT h_namespace, h_id, count(*) AS copies, max(len(h_revisions)) AS size
                  FROM wiki_history GROUP BY 1, 2)
SELECT h_namespace, count(*) AS n_pages, CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(sum(size) AS BIGINT) AS n_revisions
FROM per_page GROUP BY 1"""

DUPLICATE_PAGE_RECORDS_SQL = """
SELECT h_id, min(h_title) AS h_title, count(*) AS n_rows FROM wiki_history
GROUP BY h_id HAVING count(*) > 1"""

EDIT_SESSIONS_SQL = f"""WITH {_PAGE_REVISIONS_CTE_SQL},
timed AS (SELECT contributor, h_id, ts, r_id, ts - lag(ts) OVER (PARTITION BY contributor ORDER BY ts, h_id, r_id) AS since
          FROM revs WHERE {_HUMAN_SQL}),
numbered AS (SELECT *, count(*) FILTER (WHERE since > 3600) OVER (PARTITION BY contributor ORDER BY ts, h_id, r_id) AS nth FROM timed)
SELECT contributor, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_revisions, count(DISTINCT h_id) AS n_pages
FROM numbered GROUP BY contributor, nth"""

CO_EDITOR_PAIRS_SQL = f"""WITH
revs AS (SELECT h_id AS page_id, rev.r_contributor.r_username AS contributor,
                rev.r_contributor.r_contributor_id AS contributor_id
         FROM (SELECT h_id, unnest(h_revisions) AS rev FROM wiki_history WHERE h_namespace = 0)),
edited AS (SELECT DISTINCT contributor AS name, page_id FROM revs WHERE {_HUMAN_SQL})
SELECT a.name AS name_a, b.name AS name_b, count(*) AS n_shared
FROM edited a JOIN edited b ON a.page_id = b.page_id AND a.name < b.name
GROUP BY 1, 2 HAVING count(*) >= 2"""
