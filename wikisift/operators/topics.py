"""Topics: groups of articles that link to each other more than to the rest.

The division looks for high modularity: the share of links inside groups beyond what
articles with as many links would have by chance. Articles move to the neighbouring
group that gains most, all at once, until the division settles; each group then
becomes one node and the search goes on among groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wikisift.operators.components import component_labels
from wikisift.operators.experts import contributors_per_article, top_k_per_key
from wikisift.operators.graph import graph_edges, graph_nodes
from wikisift.sources.lake import kept


def _judged(nodes: DataFrame, between: DataFrame, total: float) -> tuple[DataFrame, float]:
    """nodes (id, degree, loop, community) with the community `better` that each would
    gain most by joining, if any, and the modularity as it is. Joins and aggregations on
    node and community ids do it; nothing holds a whole neighbourhood."""
    sizes = nodes.groupBy("community").agg(F.sum("degree").alias("size"))
    around = between.join(nodes.select(F.col("id").alias("b"), "community"), "b").select(F.col("a").alias("id"), "community", "weight") \
        .unionByName(nodes.select("id", "community", F.lit(0.0).alias("weight"))) \
        .groupBy("id", "community").agg(F.sum("weight").alias("weight")).join(sizes, "community") \
        .join(nodes.withColumnRenamed("community", "own"), "id")
    at_home = F.col("community") == F.col("own")
    gain = F.col("weight") - F.col("degree") * (F.col("size") - F.when(at_home, F.col("degree")).otherwise(0.0)) / total
    best = around.groupBy("id").agg(
        F.max(F.struct(gain.alias("gain"), "community")).alias("best"), F.max(F.when(at_home, gain)).alias("stay"),
        F.max(F.when(at_home, F.col("weight") + F.col("loop"))).alias("inside"),
        *[F.first(c).alias(c) for c in ("degree", "loop", "own")])
    judged = kept(best.select("id", "degree", "loop", F.col("own").alias("community"), "inside",
                              F.when(F.col("best.gain") > F.col("stay") + 1e-9, F.col("best.community")).alias("better")), "topic-nodes")
    modularity = judged.groupBy("community").agg(F.sum("inside").alias("inside"), F.sum("degree").alias("size")) \
        .agg(F.sum(F.col("inside") / total - (F.col("size") / total) ** 2)).first()[0]
    return judged, modularity


def _settled(links: DataFrame, least_gain: float = 1e-4) -> DataFrame:
    """(id, community) for each node of links (a, b, weight).

    Nodes that would gain by it move at once, half of them in a round. As they don't
    know of each other's moves, these can do harm together: a round that doesn't raise
    the modularity is taken back, and fewer nodes move from then on."""
    nodes = links.groupBy(F.col("a").alias("id")).agg(
        F.sum("weight").alias("degree"), F.sum(F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0.0)).alias("loop"))
    total = nodes.agg(F.sum("degree")).first()[0]
    between, best, reached = links.where("a <> b"), None, 0.0
    trial, share, turn = nodes.withColumn("community", F.col("id")), 2, 0
    while share <= 8:
        judged, modularity = _judged(trial, between, total)
        if best is None or modularity > reached + least_gain:
            best, reached = judged, modularity
            if best.where("better IS NOT NULL").isEmpty():
                break
        else:
            share *= 2
        moves = F.col("better").isNotNull() & (F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(share)) == 0)
        trial = best.select("id", "degree", "loop", F.when(moves, F.col("better")).otherwise(F.col("community")).alias("community"))
        turn += 1
    return best.select("id", "community")


def communities(edges: DataFrame) -> DataFrame:
    """(id, community) for every id in the first two columns of edges, which joins each
    pair once. A community is named by the smallest of its ids and connected by its own
    links: one that falls apart is divided, which only raises the modularity."""
    pairs = kept(edges.toDF("a", "b"), "topic-links")
    links = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).withColumn("weight", F.lit(1.0))
    labels = links.select(F.col("a").alias("id")).distinct().withColumn("community", F.col("id"))
    while not links.isEmpty():
        found = _settled(links)
        if found.where("id <> community").isEmpty():
            break
        labels = kept(labels.join(found.toDF("community", "next"), "community").select("id", F.col("next").alias("community")),
                      "topic-labels")
        links = kept(links.join(found.toDF("a", "from"), "a").join(found.toDF("b", "to"), "b")
                     .groupBy(F.col("from").alias("a"), F.col("to").alias("b")).agg(F.sum("weight").alias("weight")), "topic-links")
    inside = pairs.join(labels.toDF("a", "from"), "a").join(labels.toDF("b", "to"), "b") \
        .select("a", F.when(F.col("from") == F.col("to"), F.col("b")).otherwise(F.col("a")).alias("b"), F.col("b").alias("other"))
    return component_labels(inside.select("a", "b").unionByName(inside.select(F.col("other").alias("a"), F.col("other").alias("b")))) \
        .withColumnRenamed("component", "community")


def topic_experts(history: DataFrame, links: DataFrame) -> DataFrame:
    """(page_id, topic_id, n_articles, expert_1, expert_2, expert_3) for every article.

    A topic is named by its smallest page_id; its experts are the people with the most
    revisions on all its articles. Articles without links are topics of their own."""
    edges = graph_edges(history, links).select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    found = communities(edges)
    topics = kept(graph_nodes(history).join(found, "id", "left")
                  .select(F.col("id").alias("page_id"), F.coalesce("community", "id").alias("topic_id")), "topics")
    counts = contributors_per_article(history).join(topics, "page_id") \
        .groupBy("topic_id", "contributeur").agg(F.sum("quantite").alias("quantite"))
    names = top_k_per_key(counts, "topic_id", 3).groupBy("topic_id") \
        .agg(*[F.max(F.when(F.col("rank") == i, F.col("contributeur"))).alias(f"expert_{i}") for i in (1, 2, 3)])
    sizes = topics.groupBy("topic_id").agg(F.count(F.lit(1)).alias("n_articles"))
    return topics.join(sizes.join(names, "topic_id", "left"), "topic_id") \
        .select("page_id", "topic_id", "n_articles", "expert_1", "expert_2", "expert_3")
