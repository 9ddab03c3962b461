"""Page and revision views of the master history."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wikisift.functions.contributors import is_human
from wikisift.schemas import FLAT_HISTORY_COLUMNS


def flat_history(history: DataFrame) -> DataFrame:
    """One row per revision, r_pos its 1-based place in the page's list.

    Page columns repeat; contributor and text fields are lifted to top-level
    columns. A page without revisions gives one row with r_pos 0 and null
    revision columns. A narrow map: no shuffle.
    """
    exploded = history.select(
        "h_title", "h_namespace", "h_id",
        F.posexplode_outer("h_revisions").alias("pos", "r"))
    return exploded.select(
        "h_title", "h_namespace", "h_id",
        F.when(F.col("r").isNull(), F.lit(0)).otherwise(F.col("pos") + 1).cast("int").alias("r_pos"),
        F.col("r.r_id").alias("r_id"),
        F.col("r.r_parent_id").alias("r_parent_id"),
        F.col("r.r_timestamp").alias("r_timestamp"),
        F.col("r.r_contributor.r_username").alias("r_username"),
        F.col("r.r_contributor.r_contributor_id").alias("r_contributor_id"),
        F.col("r.r_contributor.r_contributor_ip").alias("r_contributor_ip"),
        F.col("r.r_minor").alias("r_minor"),
        F.col("r.r_comment").alias("r_comment"),
        F.col("r.r_model").alias("r_model"),
        F.col("r.r_format").alias("r_format"),
        F.col("r.r_text.r_text_id").alias("r_text_id"),
        F.col("r.r_text.r_text_bytes").alias("r_text_bytes"),
        F.col("r.r_sha1").alias("r_sha1"),
    ).select(*FLAT_HISTORY_COLUMNS)


def with_revision_fields(history: DataFrame, *fields: str) -> DataFrame:
    """history with only these fields in its revisions, so that a scan leaves
    the others (comments, hashes) unread even where whole revisions are used."""
    return history.withColumn("h_revisions", F.arrays_zip(
        *[F.col(f"h_revisions.{f}").alias(f) for f in fields]))


def page_copies(history: DataFrame) -> DataFrame:
    """(h_id, copies): how often each page is stored. Copies are identical, so
    sums over all rows of a page are this many times those of one."""
    return history.groupBy("h_id").agg(F.count(F.lit(1)).alias("copies"))


def article_pages(history: DataFrame) -> DataFrame:
    """Stored page rows of namespace 0 (articles), repeats kept.

    Titles are not inspected; the namespace filter reaches the Parquet scan.
    """
    return history.where(F.col("h_namespace") == 0)


def flatten_revisions(history: DataFrame) -> DataFrame:
    """(page_id, page_title, r_id, contributor, contributor_id), one row per
    revision of every article row. Only the contributor leaves and r_id of
    the nested revisions are read."""
    arts = article_pages(history)
    exploded = arts.select(
        F.col("h_id").alias("page_id"), F.col("h_title").alias("page_title"),
        F.explode(F.arrays_zip(
            F.col("h_revisions.r_id").alias("r_id"),
            F.col("h_revisions.r_contributor").alias("c"))).alias("z"))
    return exploded.select(
        "page_id", "page_title", F.col("z.r_id").alias("r_id"),
        F.col("z.c.r_username").alias("contributor"),
        F.col("z.c.r_contributor_id").alias("contributor_id"))


def contributor_rows(pages: DataFrame) -> DataFrame:
    """(page_id, page_title, contributor, contributor_id): one row per revision,
    reading only the contributor struct of each revision."""
    return pages.select(
        F.col("h_id").alias("page_id"), F.col("h_title").alias("page_title"),
        F.explode("h_revisions.r_contributor").alias("c"),
    ).select("page_id", "page_title",
             F.col("c.r_username").alias("contributor"),
             F.col("c.r_contributor_id").alias("contributor_id"))


def human_revisions(pages: DataFrame) -> DataFrame:
    """(page_id, page_title, contributor) for each human revision of the
    given page rows (callers pass article rows). A repeated page row
    repeats its revisions."""
    rows = contributor_rows(pages)
    return rows.where(is_human("contributor", "contributor_id")).select(
        "page_id", "page_title", "contributor")


def revision_count(history: DataFrame) -> DataFrame:
    """(h_id, n_revisions): size of each page's revision list, all
    contributors included, one row per distinct h_id. The size is taken per
    stored row and only the narrow result is de-duplicated."""
    return history.select("h_id", F.size("h_revisions").cast("int").alias("n_revisions")) \
        .dropDuplicates(["h_id"])


def count_pages(history: DataFrame, by_file: bool = False) -> DataFrame:
    """(n_pages): number of stored rows, all namespaces and repeats included.
    by_file=True gives (file_name, n_pages) per stored file of the table."""
    if by_file:
        return history.groupBy(F.col("_metadata.file_name").alias("file_name")) \
            .agg(F.count(F.lit(1)).alias("n_pages"))
    return history.agg(F.count(F.lit(1)).alias("n_pages"))


def preview_pages(history: DataFrame, n: int = 10) -> DataFrame:
    """The n stored rows with the smallest h_id and their revision counts.

    A top-n: each task keeps its n smallest before one merge, so no full sort.
    Equal ids are identical copies, so ties do not change the output.
    """
    return history.select(
        "h_title", "h_namespace", "h_id",
        F.size("h_revisions").cast("int").alias("n_revisions"),
    ).orderBy("h_id", "h_title").limit(n)


def inspect_history(history: DataFrame, n: int = 10) -> DataFrame:
    """The preview rows, each carrying the total stored row count (a scalar
    subquery, computed once)."""
    preview = preview_pages(history, n)
    total = count_pages(history).scalar()
    return preview.select("h_title", "h_namespace", "h_id", "n_revisions",
                          total.alias("n_pages"))


# ------------------------------------------------ SQL stating the results
# DuckDB statements over tables registered under their own names; they state
# what the operators above return and serve as checks of them.

HUMAN_RULE_SQL = (
    "contributor_id <> -911 AND contributor <> 'No name' "
    "AND contributor <> 'script de conversion' AND lower(contributor) NOT LIKE '%bot%'")

FLAT_HISTORY_SELECT_SQL = """
SELECT h.h_title, h.h_namespace, h.h_id, CAST(COALESCE(g.i, 0) AS INTEGER) AS r_pos,
       h.h_revisions[g.i].r_id AS r_id, h.h_revisions[g.i].r_parent_id AS r_parent_id,
       h.h_revisions[g.i].r_timestamp AS r_timestamp,
       h.h_revisions[g.i].r_contributor.r_username AS r_username,
       h.h_revisions[g.i].r_contributor.r_contributor_id AS r_contributor_id,
       h.h_revisions[g.i].r_contributor.r_contributor_ip AS r_contributor_ip,
       h.h_revisions[g.i].r_minor AS r_minor, h.h_revisions[g.i].r_comment AS r_comment,
       h.h_revisions[g.i].r_model AS r_model, h.h_revisions[g.i].r_format AS r_format,
       h.h_revisions[g.i].r_text.r_text_id AS r_text_id,
       h.h_revisions[g.i].r_text.r_text_bytes AS r_text_bytes,
       h.h_revisions[g.i].r_sha1 AS r_sha1
FROM wiki_history h
LEFT JOIN LATERAL (SELECT unnest(range(1, len(h.h_revisions) + 1)) AS i) g ON TRUE"""

SCAN_HISTORY_SQL = FLAT_HISTORY_SELECT_SQL

ARTICLE_PAGES_SQL = FLAT_HISTORY_SELECT_SQL + "\nWHERE h.h_namespace = 0"

# One row per revision of article rows, with its contributor.
ARTICLE_REVISIONS_CTE_SQL = """
article_revisions AS (
  SELECT page_id, page_title, rev.r_id AS r_id, rev.r_contributor.r_username AS contributor,
         rev.r_contributor.r_contributor_id AS contributor_id
  FROM (SELECT h_id AS page_id, h_title AS page_title, unnest(h_revisions) AS rev
        FROM wiki_history WHERE h_namespace = 0))"""

FLATTEN_REVISIONS_SQL = f"""
WITH {ARTICLE_REVISIONS_CTE_SQL}
SELECT page_id, page_title, r_id, contributor, contributor_id FROM article_revisions"""

HUMAN_REVISIONS_SQL = f"""
WITH {ARTICLE_REVISIONS_CTE_SQL}
SELECT page_id, page_title, contributor FROM article_revisions WHERE {HUMAN_RULE_SQL}"""

COUNT_PAGES_SQL = "SELECT count(*) AS n_pages FROM wiki_history"

REVISION_COUNT_SQL = """
SELECT DISTINCT h_id, CAST(len(h_revisions) AS INTEGER) AS n_revisions FROM wiki_history"""

PREVIEW_PAGES_SQL = """
SELECT h_title, h_namespace, CAST(len(h_revisions) AS INTEGER) AS n_revisions
FROM wiki_history ORDER BY h_id, h_title LIMIT 10"""

INSPECT_HISTORY_SQL = """
SELECT h_title, h_namespace, h_id, CAST(len(h_revisions) AS INTEGER) AS n_revisions,
       (SELECT count(*) FROM wiki_history) AS n_pages
FROM wiki_history ORDER BY h_id, h_title LIMIT 10"""
