"""How deep each article lies in the dense core of the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wikisift.operators.graph import graph_edges, graph_nodes
from wikisift.sources.lake import kept


def core_numbers(edges: DataFrame) -> DataFrame:
    """(id, core) for every id in the first two columns of edges, which joins each pair once:
    the largest k such that the id is among nodes that all have k links to each other.

    Every node starts with its number of links and then takes the largest h for which h of
    its neighbours have at least h. That never falls below the core and ends there, after
    far fewer rounds than taking nodes away one degree at a time. The neighbours are
    counted by value, so a hub sends one row per value, not one per neighbour."""
    a, b = edges.columns[:2]
    links = kept(edges.select(F.col(a).alias("id"), F.col(b).alias("to"))
                 .unionByName(edges.select(F.col(b).alias("id"), F.col(a).alias("to"))), "core-links")
    cores = kept(links.groupBy("id").agg(F.count(F.lit(1)).alias("core")), "cores")
    while True:
        # A neighbour counts for no more than the node's own value, which only falls. The hints
        # keep Spark from gathering all values in the driver in every round to broadcast them.
        others = cores.withColumnsRenamed({"id": "to", "core": "other"})
        values = links.join(others.hint("merge"), "to").join(cores.hint("merge"), "id") \
            .groupBy("id", "core", F.least("other", "core").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        by_value = values.groupBy("id", "core").agg(F.sort_array(F.collect_list(F.struct("value", "n")), asc=False).alias("v"))
        # Going down the values, the h-index is the best of min(value, neighbours with at least that).
        start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("h"))
        index = F.aggregate("v", start, lambda s, v: F.struct(
            (s["seen"] + v["n"]).alias("seen"), F.greatest(s["h"], F.least(s["seen"] + v["n"], v["value"])).alias("h")))["h"]
        after = kept(by_value.select("id", index.alias("next"), "core"), "cores")
        cores = after.select("id", F.col("next").alias("core"))
        if after.where("next < core").isEmpty():
            return cores


def article_cores(history: DataFrame, links: DataFrame) -> DataFrame:
    """(page_id, core) for every article, links taken as undirected; 0 without links."""
    edges = graph_edges(history, links).select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    return graph_nodes(history).join(core_numbers(edges), "id", "left") \
        .select(F.col("id").alias("page_id"), F.coalesce("core", F.lit(0)).cast("long").alias("core"))
