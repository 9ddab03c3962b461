"""Redirect pages followed to the articles they lead to.

redirects is a table (rd_from, rd_title): the page id of a redirect page and the
full title it leads to. A title names the article with exactly that title, the
smallest page id if there are several."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wikisift.config import ensure_checkpoint_dir
from wikisift.functions.titles import normalize_subject
from wikisift.operators.experts import experts_for_requests
from wikisift.operators.links import article_links, title_to_page


def redirect_ends(history: DataFrame, redirects: DataFrame) -> DataFrame:
    """(rd_from, page_id, page_title): the first article on each redirect's way
    that is no redirect itself. Redirects that end in a loop or at a title
    without an article have no row.

    Each round doubles the length of the way that every open redirect has gone,
    so the longest chain takes a logarithmic number of rounds. Redirects at every
    distance up to the longest one exist; once a round settles none, only loops
    are left."""
    ensure_checkpoint_dir(history.sparkSession)
    ids = title_to_page(history)
    sources = redirects.select(F.col("rd_from").alias("_redirect")).distinct()
    ways = redirects.distinct().join(ids, F.col("rd_title") == F.col("h_title")) \
        .join(sources, F.col("page_id") == F.col("_redirect"), "left") \
        .select("rd_from", "page_id", F.col("_redirect").isNotNull().alias("open")).checkpoint()
    before, left = None, ways.where("open").count()
    while left and left != before:
        onward = ways.select(F.col("rd_from").alias("_at"), F.col("page_id").alias("_next"), F.col("open").alias("_open"))
        further = ways.where("open").join(onward, F.col("page_id") == F.col("_at")) \
            .select("rd_from", F.col("_next").alias("page_id"), F.col("_open").alias("open"))
        ways = ways.where("NOT open").unionByName(further).checkpoint()
        before, left = left, ways.where("open").count()
    return ways.where("NOT open").join(ids, "page_id").select("rd_from", "page_id", F.col("h_title").alias("page_title"))


def redirected_titles(history: DataFrame, redirects: DataFrame) -> DataFrame:
    """(h_title, page_id, page_title): every article title with the article that it
    leads to; null where redirects lead nowhere."""
    ids = title_to_page(history)
    ends = redirect_ends(history, redirects).select("rd_from", F.struct("page_id", "page_title").alias("end"))
    sources = redirects.select(F.col("rd_from").alias("_redirect")).distinct()
    return ids.join(sources, F.col("page_id") == F.col("_redirect"), "left") \
        .join(ends, F.col("page_id") == F.col("rd_from"), "left").select(
            "h_title", F.when(F.col("_redirect").isNull(), F.struct("page_id", F.col("h_title").alias("page_title")))
            .otherwise(F.col("end")).alias("end")).select("h_title", "end.page_id", "end.page_title")


def experts_behind_redirects(history: DataFrame, links: DataFrame, redirects: DataFrame, requests: DataFrame,
                             k: int = 3) -> DataFrame:
    """(request_id, rank, page_id, contributeur, quantite): the expert search for
    the article that each requested title leads to."""
    titles = redirected_titles(history, redirects).where("page_id IS NOT NULL")
    asked = requests.select("request_id", normalize_subject("title").alias("subject")) \
        .join(titles, F.col("subject") == F.col("h_title")).select("request_id", "page_id", "page_title")
    return experts_for_requests(history, links, asked, k)


def redirect_free_links(history: DataFrame, links: DataFrame, redirects: DataFrame) -> DataFrame:
    """The article links without those of redirect pages; links to a redirect go
    to the title it leads to. Links to a redirect that leads nowhere, red links
    and repeated rows stay as they are."""
    sources = redirects.select("rd_from").distinct()
    changed = redirected_titles(history, redirects).where("page_title <> h_title").select("h_title", "page_title")
    kept = article_links(links)
    kept = kept.join(sources, kept["pl_from"] == sources["rd_from"], "left_anti")
    return kept.join(changed, kept["pl_title"] == changed["h_title"], "left").select(
        "pl_from", "pl_namespace", F.coalesce("page_title", "pl_title").alias("pl_title"), "pl_from_namespace")


# ------------------------------------------------ SQL stating the results

_REDIRECT_CTES_SQL = """
ids AS (SELECT h_title, min(h_id) AS pid FROM wiki_history WHERE h_namespace = 0 GROUP BY 1),
redirect AS (SELECT DISTINCT rd_from, pid AS target FROM wiki_redirects LEFT JOIN ids ON h_title = rd_title),
way AS (SELECT rd_from, target FROM redirect
        UNION SELECT w.rd_from, r.target FROM way w JOIN redirect r ON r.rd_from = w.target),
ends AS (SELECT rd_from, target FROM way WHERE target IS NOT NULL AND target NOT IN (SELECT rd_from FROM redirect)),
leads AS (SELECT i.h_title, CASE WHEN r.rd_from IS NULL THEN i.pid ELSE e.target END AS pid
          FROM ids i LEFT JOIN redirect r ON r.rd_from = i.pid LEFT JOIN ends e ON e.rd_from = i.pid)"""

REDIRECT_FREE_LINKS_SQL = f"""WITH RECURSIVE {_REDIRECT_CTES_SQL}
SELECT l.pl_from, l.pl_namespace, COALESCE(t.h_title, l.pl_title) AS pl_title, l.pl_from_namespace
FROM wiki_links l LEFT JOIN leads d ON d.h_title = l.pl_title LEFT JOIN ids t ON t.pid = d.pid
WHERE l.pl_namespace = 0 AND l.pl_from_namespace = 0 AND l.pl_from NOT IN (SELECT rd_from FROM redirect)"""

SUBJECT_REDIRECTS_SQL = f"""WITH RECURSIVE {_REDIRECT_CTES_SQL},
asked AS (SELECT s.request_id, d.pid AS page_id, t.h_title AS page_title FROM subject_requests s
          JOIN leads d ON d.h_title = replace(s.title, '_', ' ') JOIN ids t ON t.pid = d.pid),
links AS (SELECT DISTINCT pl_from, pl_title FROM wiki_links WHERE pl_namespace = 0 AND pl_from_namespace = 0),
subjects AS (SELECT DISTINCT page_id, page_title FROM asked),
around AS (SELECT page_id, page_id AS near FROM subjects
           UNION SELECT s.page_id, l.pl_from FROM subjects s JOIN links l ON l.pl_title = s.page_title
           UNION SELECT s.page_id, h.h_id FROM subjects s JOIN links l ON l.pl_from = s.page_id
                 JOIN wiki_history h ON h.h_title = l.pl_title AND h.h_namespace = 0),
edits AS (SELECT h_id, unnest(h_revisions).r_contributor AS c FROM wiki_history WHERE h_namespace = 0),
totals AS (SELECT a.page_id, c.r_username AS contributeur, count(*) AS quantite FROM around a JOIN edits e ON e.h_id = a.near
           WHERE c.r_contributor_id <> -911 AND c.r_username NOT IN ('No name', 'script de conversion')
             AND lower(c.r_username) NOT LIKE '%bot%' GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY quantite DESC, contributeur) AS rank FROM totals)
SELECT a.request_id, CAST(r.rank AS INTEGER) AS rank, a.page_id, r.contributeur, r.quantite
FROM asked a JOIN ranked r ON r.page_id = a.page_id WHERE r.rank <= 3"""
