"""Connected components of any edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wikisift.config import ensure_checkpoint_dir


def component_labels(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in the first two columns of edges: the
    smallest id that its undirected links reach. Self-links only name a node.

    Alternates two rewrites of the edge table (large-star and small-star):
    every node's larger neighbours are linked to the smallest node around it,
    then its smaller neighbours are. Both keep the components and shorten the
    paths, so the table turns into one star per component after a number of
    rounds that grows with the logarithm of the component's size, not with
    its diameter. A round is two aggregations and two joins on node ids; no
    neighbour list is ever collected. Each round is written to the checkpoint
    folder, and the loop ends only when the table no longer changes."""
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    pairs = edges.where(a.isNotNull() & b.isNotNull()) \
        .select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")).distinct().checkpoint()
    alone = pairs.where("lo = hi").select(F.col("hi").alias("id"))
    links = pairs.where("lo < hi")
    seen = None
    while True:
        lowest = links.groupBy(F.col("lo").alias("at")).agg(F.min("lo").alias("low")) \
            .unionByName(links.groupBy(F.col("hi").alias("at")).agg(F.min("lo").alias("low"))) \
            .groupBy("at").agg(F.min("low").alias("low"))
        large = links.join(lowest, links["lo"] == lowest["at"]) \
            .select(F.col("low").alias("lo"), "hi").distinct()
        roots = large.groupBy(F.col("hi").alias("at")).agg(F.min("lo").alias("low"))
        small = large.join(roots, large["hi"] == roots["at"]).where("lo <> low") \
            .select(F.col("low").alias("lo"), F.col("lo").alias("hi"))
        links = small.unionByName(roots.select(F.col("low").alias("lo"), F.col("at").alias("hi"))) \
            .distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("lo", "hi"))).first()
        if state == seen:
            break
        seen = state
    leaves = links.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    roots = links.select(F.col("lo").alias("id")).unionByName(alone).distinct() \
        .join(leaves.select("id"), "id", "left_anti")
    return leaves.unionByName(roots.select("id", F.col("id").alias("component")))
