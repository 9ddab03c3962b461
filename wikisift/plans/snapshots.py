"""Merging a newer dump into the master tables, and comparing the two.

Merges never touch the current master: the merged table is written to a
new folder, so if the merge fails the previous master stays readable, and
running it again with the same dump gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wikisift.operators.revisions import page_copies


def merge_history(master: DataFrame, dump_pages: DataFrame) -> DataFrame:
    """Each h_id of either side once: the dump's version when the dump has
    the page, else the master's. Nothing is deleted.

    Copies of a page are identical, so one per h_id is kept; rows without an h_id are
    nobody's copies and all stay. Both the comparison with the dump and the search for
    copies need pages dealt out by h_id, so whole rows are read and moved only once.
    dump_pages is read several times: pass a stored table."""
    cols = ["h_title", "h_namespace", "h_id", "h_revisions"]
    master, newer = master.select(*cols), dump_pages.select(*cols)

    def once(pages: DataFrame) -> DataFrame:
        return pages.where("h_id IS NOT NULL").repartition("h_id").dropDuplicates(["h_id"])

    kept = master.join(page_copies(newer), "h_id", "left_anti").select(*cols)
    return once(newer).unionByName(once(kept)).unionByName(newer.unionByName(master).where("h_id IS NULL"))


def merge_pagelinks(master: DataFrame, dump_links: DataFrame) -> DataFrame:
    """Every dump link, plus every master link whose source has no dump link;
    repeated rows keep their multiplicity. The dump's sources are reduced to
    distinct ids before the anti-join."""
    cols = ["pl_from", "pl_namespace", "pl_title", "pl_from_namespace"]
    sources = dump_links.select("pl_from").distinct()
    kept = master.select(*cols).join(sources, "pl_from", "left_anti").select(*cols)
    return dump_links.select(*cols).unionByName(kept)


def history_diff(master: DataFrame, dump_pages: DataFrame) -> DataFrame:
    """(h_id, title, status, n_revisions_master, n_revisions_dump) per h_id
    of either side: 'added' (dump only), 'kept' (master only) or 'both'.

    Each side is reduced to one narrow row per page before the full outer
    join, so nested revision lists are never shuffled."""
    m = master.select("h_id", F.col("h_title").alias("m_title"),
                      F.size("h_revisions").cast("int").alias("n_revisions_master")) \
        .dropDuplicates(["h_id"])
    d = dump_pages.select("h_id", F.col("h_title").alias("d_title"),
                          F.size("h_revisions").cast("int").alias("n_revisions_dump")) \
        .dropDuplicates(["h_id"])
    j = m.join(d, "h_id", "full_outer")
    status = (F.when(F.col("m_title").isNull(), F.lit("added"))
              .when(F.col("d_title").isNull(), F.lit("kept"))
              .otherwise(F.lit("both")))
    return j.select("h_id", F.coalesce("d_title", "m_title").alias("title"), status.alias("status"),
                    "n_revisions_master", "n_revisions_dump")
