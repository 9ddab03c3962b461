"""A small panel of contributors that has an expert on every article."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wikisift.operators.experts import experts_per_article, global_row_number
from wikisift.sources.lake import kept


def covering_panel(experts: DataFrame) -> DataFrame:
    """(position, contributeur, n_new) from rows (page_id, contributeur), few per page.

    Each member is the name that adds most pages to those before it; among equals a hash
    of the name decides. Choosing one at a time would take a round per member. But a name
    that adds more than every name it shares an open page with keeps that lead until its
    turn, whatever is chosen elsewhere. So a round takes all such names, wherever they
    stand, and sorting them at the end gives the order of choosing one by one."""
    pages = experts.select("page_id", "contributeur").distinct().groupBy("page_id") \
        .agg(F.collect_list("contributeur").alias("names"))
    rounds = []
    while True:
        asked = pages.select("page_id", F.explode("names").alias("name"))
        adds = asked.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
        # Without the hints, Spark would gather these tables in the driver in every round.
        pages = kept(asked.join(adds.hint("merge"), "name").groupBy("page_id").agg(
            F.collect_list("name").alias("names"), F.max(F.struct("n", F.xxhash64("name").alias("turn"), "name")).alias("best")),
            "panel-pages")
        leading = pages.groupBy("best").agg(F.count(F.lit(1)).alias("pages")).where("pages = best.n").select("best.*")
        chosen = kept(leading, "panel-members")
        rounds.append(chosen)
        if chosen.isEmpty():
            break
        pages = pages.join(chosen.hint("merge"), F.col("best.name") == chosen["name"], "left_anti").select("page_id", "names")
    members = rounds[0]
    for more in rounds[1:]:
        members = members.unionByName(more)
    return global_row_number(members, [F.desc("n"), F.desc("turn"), F.desc("name")], "position") \
        .select("position", F.col("name").alias("contributeur"), F.col("n").alias("n_new"))


def expert_panel(history: DataFrame, k: int = 3) -> DataFrame:
    """(position, contributeur, n_new): a panel with one of the k foremost contributors of
    every article that has any; n_new articles have no expert among earlier members."""
    return covering_panel(experts_per_article(history, k))
