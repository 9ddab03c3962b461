"""Link-table views: article links, the subject's links, and link analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wikisift.operators.hubs import join_in_cells
from wikisift.operators.revisions import article_pages


def article_links(links: DataFrame) -> DataFrame:
    """Links whose source and target are both articles (namespace 0).

    Repeats, self-links, unknown sources and red links are kept. Both
    predicates reach the Parquet scan."""
    return links.where((F.col("pl_namespace") == 0) & (F.col("pl_from_namespace") == 0))


def article_title_ids(history: DataFrame) -> DataFrame:
    """(h_title, h_id) for article pages, one row per distinct pair. Narrow
    (two columns) and small: one row per article."""
    return article_pages(history).select("h_title", "h_id").distinct()


def title_to_page(history: DataFrame) -> DataFrame:
    """(h_title, page_id): each article title with its smallest h_id."""
    return article_pages(history).groupBy("h_title").agg(F.min("h_id").alias("page_id"))


def inbound_links(links: DataFrame, subject: DataFrame) -> DataFrame:
    """(pl_from): distinct sources of article links to the subject's title.

    subject has (pid, ptitle) and zero or one row; it is broadcast, so the
    link table is scanned once without a shuffle on its side."""
    arts = article_links(links)
    return arts.join(F.broadcast(subject), arts["pl_title"] == subject["ptitle"], "left_semi") \
        .select("pl_from").distinct()


def outbound_links(links: DataFrame, subject: DataFrame) -> DataFrame:
    """(pl_title): distinct titles the subject article links to, whether or
    not a page has that title."""
    arts = article_links(links)
    return arts.join(F.broadcast(subject), arts["pl_from"] == subject["pid"], "left_semi") \
        .select("pl_title").distinct()


def on_inbound_pages(pages: DataFrame, inbound: DataFrame) -> DataFrame:
    """Page rows whose h_id is an inbound source; repeated links do not
    multiply rows (a semi-join)."""
    return pages.join(inbound, pages["h_id"] == inbound["pl_from"], "left_semi")


def on_outbound_pages(pages: DataFrame, outbound: DataFrame) -> DataFrame:
    """Page rows whose h_title is an outbound title; a red link matches nothing."""
    return pages.join(outbound, pages["h_title"] == outbound["pl_title"], "left_semi")


def resolve_link_targets(history: DataFrame, links: DataFrame) -> DataFrame:
    """(pl_from, target_id): article links as id-to-id edges between
    existing articles. target_id is the smallest h_id with the link's title.

    The title -> id table has one narrow row per article and is joined by
    shuffle (or broadcast when adaptive execution measures it small). The
    link side is reduced to distinct (pl_from, pl_title) pairs first, which
    also removes repeated links before the join."""
    edges = article_links(links).select("pl_from", "pl_title").distinct()
    targets = title_to_page(history)
    return edges.join(targets, edges["pl_title"] == targets["h_title"]) \
        .select("pl_from", F.col("page_id").alias("target_id")).distinct()


def link_degrees(history: DataFrame, links: DataFrame) -> DataFrame:
    """(page_id, h_title, in_degree, out_degree) of every article.

    out: distinct targets of its article links; in: distinct sources of
    article links to its title. Both counts are pre-aggregated on the link
    side (one row per source, one per title) before meeting the pages, so
    a hub title is one row, not a tenth of the table."""
    arts = article_links(links).select("pl_from", "pl_title").distinct()
    out_deg = arts.groupBy("pl_from").agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = arts.groupBy("pl_title").agg(F.count(F.lit(1)).alias("in_degree"))
    pages = article_pages(history).select(F.col("h_id").alias("page_id"), "h_title").distinct()
    return (pages
            .join(in_deg, pages["h_title"] == in_deg["pl_title"], "left")
            .join(out_deg, pages["page_id"] == out_deg["pl_from"], "left")
            .select("page_id", "h_title",
                    F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree")))


def wanted_pages(history: DataFrame, links: DataFrame) -> DataFrame:
    """Red links: (pl_title, n_links, n_sources) for article-link targets
    that no article has as title. Aggregated per title before the anti-join."""
    per_title = article_links(links).groupBy("pl_title").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count_distinct("pl_from").alias("n_sources"))
    titles = article_pages(history).select("h_title")
    return per_title.join(titles, per_title["pl_title"] == titles["h_title"], "left_anti")


def orphan_articles(history: DataFrame, links: DataFrame) -> DataFrame:
    """(h_id, h_title) of articles no other page reaches by an article link.
    A self-link does not count; a source missing from the history does.

    Some source differs from the article exactly if the smallest or the largest
    one does, so a hub title meets the pages as one row."""
    reached = article_links(links).groupBy("pl_title").agg(F.min("pl_from").alias("low"), F.max("pl_from").alias("high"))
    pages = article_pages(history).select("h_id", "h_title").distinct()
    cond = (pages["h_title"] == reached["pl_title"]) \
        & ((pages["h_id"] != reached["low"]) | (pages["h_id"] != reached["high"]))
    return pages.join(reached, cond, "left_anti")


def dead_end_articles(history: DataFrame, links: DataFrame) -> DataFrame:
    """(h_id, h_title) of articles that are the source of no article link."""
    sources = article_links(links).select("pl_from")
    pages = article_pages(history).select("h_id", "h_title").distinct()
    return pages.join(sources, pages["h_id"] == sources["pl_from"], "left_anti")


def reciprocal_links(history: DataFrame, links: DataFrame) -> DataFrame:
    """(page_a, page_b), page_a < page_b: distinct article pairs linking both
    ways. Titles resolve to every article id with that title.

    One pass over resolved edges: each edge is keyed by its unordered pair,
    and a pair is reciprocal when both directions occur."""
    edges = article_links(links).select("pl_from", "pl_title").distinct()
    ids = article_title_ids(history)
    sources = article_pages(history).select(F.col("h_id").alias("src")).distinct()
    resolved = (edges.join(ids, edges["pl_title"] == ids["h_title"])
                .join(sources, edges["pl_from"] == sources["src"], "left_semi")
                .select(F.col("pl_from").alias("u"), F.col("h_id").alias("v"))
                .where(F.col("u") != F.col("v")).distinct())
    keyed = resolved.select(F.least("u", "v").alias("page_a"), F.greatest("u", "v").alias("page_b"),
                            (F.col("u") < F.col("v")).alias("forward"))
    return keyed.groupBy("page_a", "page_b").agg(
        F.count_distinct("forward").alias("n_dirs")).where(F.col("n_dirs") == 2) \
        .select("page_a", "page_b")


def related_articles(history: DataFrame, links: DataFrame, k: int = 10, least: int = 2) -> DataFrame:
    """(page_id, rank, related_id, n_shared, similarity): for every article, the k
    articles whose linking pages overlap most with its own: the share of shared
    sources among those of either, if at least `least` are shared. Equal shares go
    by id. Sources need not be in the history.

    A source with very many links makes many pairs; several tasks share them."""
    edges = resolve_link_targets(history, links)
    sources = edges.groupBy("target_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = join_in_cells(edges.withColumnRenamed("target_id", "a"), edges.withColumnRenamed("target_id", "b"), ["pl_from"], "a", "b") \
        .where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_shared")).where(F.col("n_shared") >= least)
    pairs = pairs.join(sources.toDF("a", "n_a"), "a").join(sources.toDF("b", "n_b"), "b") \
        .withColumn("similarity", F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared")))
    both = F.explode(F.array(F.struct(F.col("a").alias("page_id"), F.col("b").alias("related_id")),
                             F.struct(F.col("b").alias("page_id"), F.col("a").alias("related_id"))))
    nearest = F.row_number().over(Window.partitionBy("page_id").orderBy(F.desc("similarity"), "related_id"))
    return pairs.select(both.alias("p"), "n_shared", "similarity").select("p.*", "n_shared", "similarity") \
        .withColumn("rank", nearest).where(F.col("rank") <= k) \
        .select("page_id", "rank", "related_id", "n_shared", "similarity")


def duplicate_link_rows(links: DataFrame) -> DataFrame:
    """Link rows stored more than once, with their number of occurrences."""
    return links.groupBy("pl_from", "pl_namespace", "pl_title", "pl_from_namespace") \
        .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def links_by_namespace_pair(links: DataFrame) -> DataFrame:
    """(pl_from_namespace, pl_namespace, n_links, n_distinct).

    Distinct rows are counted by first grouping on all four columns (with
    map-side partial counts), then rolling up to the namespace pair."""
    per_row = links.groupBy("pl_from_namespace", "pl_namespace", "pl_from", "pl_title") \
        .agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("pl_from_namespace", "pl_namespace").agg(
        F.sum("n").cast("bigint").alias("n_links"),
        F.count(F.lit(1)).alias("n_distinct"))


# ------------------------------------------------ SQL stating the results
# DuckDB statements stating what the link operators return.

ARTICLE_LINKS_SQL = """
SELECT pl_from, pl_namespace, pl_title, pl_from_namespace FROM wiki_links
WHERE pl_namespace = 0 AND pl_from_namespace = 0"""

SCAN_PAGELINKS_SQL = "SELECT pl_from, pl_namespace, pl_title, pl_from_namespace FROM wiki_links"

_ALINKS_CTE_SQL = """alinks AS (SELECT DISTINCT pl_from, pl_title FROM wiki_links
                   WHERE pl_namespace = 0 AND pl_from_namespace = 0),
arts AS (SELECT DISTINCT h_id, h_title FROM wiki_history WHERE h_namespace = 0)"""

RESOLVE_LINK_TARGETS_SQL = f"""WITH {_ALINKS_CTE_SQL},
targets AS (SELECT h_title, min(h_id) AS target_id FROM arts GROUP BY 1)
SELECT DISTINCT l.pl_from, t.target_id FROM alinks l JOIN targets t ON t.h_title = l.pl_title"""

LINK_DEGREES_SQL = f"""WITH {_ALINKS_CTE_SQL},
outd AS (SELECT pl_from, count(*) AS d FROM alinks GROUP BY 1),
ind AS (SELECT pl_title, count(*) AS d FROM alinks GROUP BY 1)
SELECT a.h_id AS page_id, a.h_title, COALESCE(i.d, 0) AS in_degree, COALESCE(o.d, 0) AS out_degree
FROM arts a LEFT JOIN ind i ON i.pl_title = a.h_title LEFT JOIN outd o ON o.pl_from = a.h_id"""

WANTED_PAGES_SQL = """
SELECT pl_title, count(*) AS n_links, count(DISTINCT pl_from) AS n_sources
FROM wiki_links WHERE pl_namespace = 0 AND pl_from_namespace = 0
  AND pl_title NOT IN (SELECT h_title FROM wiki_history WHERE h_namespace = 0)
GROUP BY pl_title"""

ORPHAN_ARTICLES_SQL = f"""WITH {_ALINKS_CTE_SQL}
SELECT a.h_id, a.h_title FROM arts a
WHERE NOT EXISTS (SELECT 1 FROM alinks l WHERE l.pl_title = a.h_title AND l.pl_from <> a.h_id)"""

DEAD_END_ARTICLES_SQL = f"""WITH {_ALINKS_CTE_SQL}
SELECT a.h_id, a.h_title FROM arts a
WHERE NOT EXISTS (SELECT 1 FROM alinks l WHERE l.pl_from = a.h_id)"""

RECIPROCAL_LINKS_SQL = f"""WITH {_ALINKS_CTE_SQL},
edges AS (SELECT DISTINCT l.pl_from AS u, t.h_id AS v FROM alinks l
          JOIN arts t ON t.h_title = l.pl_title
          WHERE l.pl_from IN (SELECT h_id FROM arts) AND l.pl_from <> t.h_id)
SELECT e.u AS page_a, e.v AS page_b FROM edges e JOIN edges f ON f.u = e.v AND f.v = e.u
WHERE e.u < e.v"""

RELATED_ARTICLES_SQL = f"""WITH {_ALINKS_CTE_SQL},
targets AS (SELECT h_title, min(h_id) AS target_id FROM arts GROUP BY 1),
edges AS (SELECT DISTINCT l.pl_from, t.target_id FROM alinks l JOIN targets t ON t.h_title = l.pl_title),
sizes AS (SELECT target_id, count(*) AS n FROM edges GROUP BY 1),
pairs AS (SELECT a.target_id AS page_id, b.target_id AS related_id, count(*) AS n_shared FROM edges a
          JOIN edges b ON a.pl_from = b.pl_from AND a.target_id <> b.target_id GROUP BY 1, 2 HAVING count(*) >= 2),
scored AS (SELECT p.*, p.n_shared / (a.n + b.n - p.n_shared) AS similarity FROM pairs p
           JOIN sizes a ON a.target_id = p.page_id JOIN sizes b ON b.target_id = p.related_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY similarity DESC, related_id) AS rank FROM scored)
SELECT page_id, CAST(rank AS INTEGER) AS rank, related_id, n_shared, similarity FROM ranked WHERE rank <= 10"""

DUPLICATE_LINK_ROWS_SQL = """
SELECT pl_from, pl_namespace, pl_title, pl_from_namespace, count(*) AS n_rows
FROM wiki_links GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

LINKS_BY_NAMESPACE_PAIR_SQL = """
SELECT pl_from_namespace, pl_namespace, count(*) AS n_links,
       count(DISTINCT (pl_from, pl_title)) AS n_distinct
FROM wiki_links GROUP BY 1, 2"""
