"""Checks on revision chains within a page.

The order that matters is the stored order of a page's revision list, and
the whole list is one row: each check is an array expression over that
row, so no revision is shuffled to line it up with its neighbours. Copies
of a page give identical findings, folded on the narrow (h_id, r_id) key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wikisift.functions.contributors import is_human
from wikisift.operators.revisions import article_pages, with_revision_fields


def _previous(revs: Column, i: Column) -> Column:
    """Revision stored just before 0-based position i (caller ensures i > 0)."""
    return F.get(revs, i - 1)


def _findings(history: DataFrame, build, *fields: str) -> DataFrame:
    """Explode the per-page array of findings built by build(revs), which reads
    these fields of the revisions, and fold copies."""
    rows = with_revision_fields(history, *fields).select("h_id", F.explode(build(F.col("h_revisions"))).alias("f"))
    return rows.select("h_id", "f.*").dropDuplicates(["h_id", "r_id"])


def revision_size_delta(history: DataFrame) -> DataFrame:
    """(h_id, r_id, contributor, delta): r_text_bytes minus the previous
    revision's; null for a page's first revision or when either size is -911."""
    def build(revs):
        def one(r, i):
            cur = r["r_text"]["r_text_bytes"]
            prev = _previous(revs, i)["r_text"]["r_text_bytes"]
            delta = F.when((i > 0) & (cur != -911) & (prev != -911), cur - prev)
            return F.struct(r["r_id"].alias("r_id"), r["r_contributor"]["r_username"].alias("contributor"),
                            delta.cast("bigint").alias("delta"))
        return F.transform(revs, one)
    return _findings(history, build, "r_id", "r_contributor", "r_text")


def broken_parent_chains(history: DataFrame) -> DataFrame:
    """(h_id, r_id, r_parent_id, expected_parent) of revisions, other than a
    page's first, whose parent is not the revision stored just before."""
    def build(revs):
        def one(r, i):
            expected = F.when(i > 0, _previous(revs, i)["r_id"])
            return F.struct(r["r_id"].alias("r_id"), r["r_parent_id"].alias("r_parent_id"),
                            expected.alias("expected_parent"))
        tagged = F.transform(revs, one)
        return F.filter(tagged, lambda t: t["expected_parent"].isNotNull()
                        & ~t["r_parent_id"].eqNullSafe(t["expected_parent"]))
    return _findings(history, build, "r_id", "r_parent_id")


def out_of_order_revisions(history: DataFrame) -> DataFrame:
    """(h_id, r_id, r_timestamp, lateness): revisions stored after one with a
    later timestamp; lateness = that latest earlier timestamp minus its own.

    The running maximum is a window over the stored position within each
    page. Revisions are unnested with their position, partitioned by page
    once, copies folded inside that partitioning, and the window reuses it."""
    exploded = with_revision_fields(history, "r_id", "r_timestamp").select("h_id", F.posexplode("h_revisions").alias("pos", "r")).select(
        "h_id", "pos", F.col("r.r_id").alias("r_id"), F.col("r.r_timestamp").alias("r_timestamp"))
    one_copy = exploded.repartition("h_id").dropDuplicates(["h_id", "pos"])
    w = Window.partitionBy("h_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    with_max = one_copy.withColumn("before", F.max("r_timestamp").over(w))
    late = with_max.where(F.col("r_timestamp") < F.col("before"))
    return late.select("h_id", "r_id", "r_timestamp",
                       (F.col("before") - F.col("r_timestamp")).cast("bigint").alias("lateness")) \
        .dropDuplicates(["h_id", "r_id"])


def reverts(history: DataFrame) -> DataFrame:
    """(h_id, r_id, reverted_to, contributor, contributor_id, pos, back_to):
    revisions whose sha1 equals that of an earlier revision other than the one
    just before; pos and back_to are the places of both in the page's list.

    Within the page row, revisions with a hash are sorted by (sha1, position)
    into a column of their own; equal hashes become neighbours, so the latest
    earlier match is one or two places back. O(n log n) per page, no shuffle."""
    keyed = F.filter(
        F.transform("h_revisions", lambda r, i: F.struct(
            r["r_sha1"].alias("s"), i.alias("pos"), r["r_id"].alias("r_id"),
            r["r_contributor"].alias("c"))),
        lambda t: t["s"].isNotNull())
    sorted_rows = with_revision_fields(history, "r_id", "r_contributor", "r_sha1").select("h_id", F.array_sort(keyed).alias("ordered"))
    ordered = F.col("ordered")

    def one(t, k):
        p1 = F.when(k >= 1, F.get(ordered, k - 1))
        p2 = F.when(k >= 2, F.get(ordered, k - 2))
        same1 = F.coalesce(p1["s"] == t["s"], F.lit(False))
        same2 = F.coalesce(p2["s"] == t["s"], F.lit(False))
        target = (F.when(same1 & (p1["pos"] != t["pos"] - 1), p1)
                  .when(same1 & same2, p2))
        return F.struct(t["r_id"].alias("r_id"), target["r_id"].alias("reverted_to"),
                        t["c"]["r_username"].alias("contributor"), t["c"]["r_contributor_id"].alias("contributor_id"),
                        t["pos"].alias("pos"), target["pos"].alias("back_to"))
    found = F.filter(F.transform(ordered, one), lambda x: x["reverted_to"].isNotNull())
    rows = sorted_rows.select("h_id", F.explode(found).alias("f"))
    return rows.select("h_id", "f.*").dropDuplicates(["h_id", "r_id"])


def identity_reverts(history: DataFrame) -> DataFrame:
    """(h_id, r_id, reverted_to, n_undone, contributor): revisions that restore an
    earlier version of their page exactly, and how many revisions that undid."""
    return reverts(history).select("h_id", "r_id", "reverted_to",
                                   (F.col("pos") - F.col("back_to") - 1).cast("int").alias("n_undone"), "contributor")


def mutual_reverts(history: DataFrame) -> DataFrame:
    """(page_id, name_a, name_b, a_undid, b_undid): pairs of human contributors who
    undid each other's revisions on an article, and how many of them, each counted
    once however often it was undone.

    What a name's reverts undid is merged into spans that do not overlap before
    the spans are opened, so a revision undone a hundred times is one row."""
    articles = article_pages(history)
    human = reverts(articles).where(is_human("contributor", "contributor_id"))
    undone = human.select("h_id", "contributor", (F.col("back_to") + 1).alias("low"), (F.col("pos") - 1).alias("high"))
    order = Window.partitionBy("h_id", "contributor").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("low") > F.max("high").over(order) + 1, F.lit(True)).cast("int")
    spans = undone.withColumn("opens", opens) \
        .withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("h_id", "contributor", "span").agg(F.min("low").alias("low"), F.max("high").alias("high")) \
        .select("h_id", "contributor", F.explode(F.sequence("low", "high")).alias("pos"))
    authors = articles.select("h_id", F.col("h_revisions.r_contributor").alias("c")).dropDuplicates(["h_id"]) \
        .select("h_id", F.posexplode("c").alias("pos", "c")).where(is_human("c.r_username", "c.r_contributor_id")) \
        .select("h_id", "pos", F.col("c.r_username").alias("author"))
    counts = spans.join(authors, ["h_id", "pos"]).where("author <> contributor") \
        .groupBy("h_id", "contributor", "author").agg(F.count(F.lit(1)).alias("n"))
    by_a = F.col("contributor") < F.col("author")
    return counts.groupBy(F.col("h_id").alias("page_id"), F.least("contributor", "author").alias("name_a"),
                          F.greatest("contributor", "author").alias("name_b")) \
        .agg(F.sum(F.when(by_a, F.col("n"))).alias("a_undid"), F.sum(F.when(~by_a, F.col("n"))).alias("b_undid")) \
        .where("a_undid IS NOT NULL AND b_undid IS NOT NULL")


# ------------------------------------------------ SQL stating the results
# DuckDB statements stating what the chain checks return; positions come
# from the stored list order.

_POSITIONED_CTE_SQL = """
pages AS (SELECT h_id, any_value(h_revisions) AS h_revisions FROM wiki_history GROUP BY h_id),
pos AS (SELECT p.h_id, g.i AS pos, p.h_revisions[g.i] AS rev,
               CASE WHEN g.i > 1 THEN p.h_revisions[g.i - 1] END AS prev
        FROM pages p, LATERAL (SELECT unnest(range(1, len(p.h_revisions) + 1)) AS i) g)"""

REVISION_SIZE_DELTA_SQL = f"""WITH {_POSITIONED_CTE_SQL}
SELECT h_id, rev.r_id AS r_id, rev.r_contributor.r_username AS contributor,
       CASE WHEN prev IS NOT NULL AND rev.r_text.r_text_bytes <> -911 AND prev.r_text.r_text_bytes <> -911
            THEN rev.r_text.r_text_bytes - prev.r_text.r_text_bytes END AS delta
FROM pos"""

BROKEN_PARENT_CHAINS_SQL = f"""WITH {_POSITIONED_CTE_SQL}
SELECT h_id, rev.r_id AS r_id, rev.r_parent_id AS r_parent_id, prev.r_id AS expected_parent
FROM pos WHERE prev IS NOT NULL AND rev.r_parent_id IS DISTINCT FROM prev.r_id"""

OUT_OF_ORDER_REVISIONS_SQL = f"""WITH {_POSITIONED_CTE_SQL},
runs AS (SELECT h_id, rev.r_id AS r_id, rev.r_timestamp AS ts,
                max(rev.r_timestamp) OVER (PARTITION BY h_id ORDER BY pos
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
         FROM pos)
SELECT h_id, r_id, ts AS r_timestamp, before - ts AS lateness FROM runs WHERE ts < before"""

IDENTITY_REVERTS_SQL = f"""WITH {_POSITIONED_CTE_SQL},
hashed AS (SELECT h_id, pos, rev.r_id AS r_id, rev.r_sha1 AS s,
                  rev.r_contributor.r_username AS contributor FROM pos WHERE rev.r_sha1 IS NOT NULL),
matched AS (SELECT a.h_id, a.r_id, a.contributor, a.pos, max(b.pos) AS tpos
            FROM hashed a JOIN hashed b ON a.h_id = b.h_id AND a.s = b.s AND b.pos < a.pos - 1
            GROUP BY 1, 2, 3, 4)
SELECT m.h_id, m.r_id, h.r_id AS reverted_to, CAST(m.pos - m.tpos - 1 AS INTEGER) AS n_undone,
       m.contributor
FROM matched m JOIN hashed h ON h.h_id = m.h_id AND h.pos = m.tpos"""

MUTUAL_REVERTS_SQL = f"""WITH {_POSITIONED_CTE_SQL.replace("FROM wiki_history", "FROM wiki_history WHERE h_namespace = 0")},
edits AS (SELECT h_id, pos, rev.r_sha1 AS s, rev.r_contributor.r_username AS name,
                 rev.r_contributor.r_contributor_id <> -911
                 AND rev.r_contributor.r_username NOT IN ('No name', 'script de conversion')
                 AND lower(rev.r_contributor.r_username) NOT LIKE '%bot%' AS human FROM pos),
matched AS (SELECT a.h_id, a.name, a.pos, max(b.pos) AS back FROM edits a
            JOIN edits b ON a.h_id = b.h_id AND a.s = b.s AND b.pos < a.pos - 1 WHERE a.human GROUP BY 1, 2, 3),
undone AS (SELECT m.h_id, m.name AS by, u.name AS whose, count(DISTINCT u.pos) AS n FROM matched m
           JOIN edits u ON u.h_id = m.h_id AND u.pos > m.back AND u.pos < m.pos AND u.human AND u.name <> m.name GROUP BY 1, 2, 3)
SELECT a.h_id AS page_id, a.by AS name_a, a.whose AS name_b, a.n AS a_undid, b.n AS b_undid
FROM undone a JOIN undone b ON a.h_id = b.h_id AND a.by = b.whose AND a.whose = b.by WHERE a.by < a.whose"""
