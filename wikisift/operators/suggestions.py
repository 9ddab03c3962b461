"""Suggest articles for titles that name none because they are misspelt.

Two titles at most two edits apart become equal once up to two characters are deleted
from each, so an index of all such shortened titles finds every pair without comparing
all titles. It grows with the square of a title's length; longer titles are cut into
three pieces instead, one of which two edits leave as it is, if moved by two places
at most. An exact edit distance decides on each pair found."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wikisift.functions.titles import normalize_subject
from wikisift.operators.links import article_links, title_to_page

_SHORT = 24  # characters up to which a title is indexed by its shortened forms

# All forms of t without characters i and j, where 0 stands for no character.
_SHORTENED = """flatten(transform(sequence(0, length(t)), i -> transform(sequence(i, length(t)), j ->
    xxhash64(0, 0, concat(left(t, i - 1), substring(t, i + 1, j - i - 1), substring(t, j + 1))))))"""
# The three pieces of a title of n characters, known by n and their number.
_PIECES = """transform(sequence(0, 2), p -> xxhash64(length(t), p,
    substring(t, length(t) * p div 3 + 1, length(t) * (p + 1) div 3 - length(t) * p div 3)))"""
# What those pieces would be in t, had it n characters before two edits at most.
_SOUGHT = f"""flatten(flatten(transform(filter(sequence(length(t) - 2, length(t) + 2), n -> n > {_SHORT}), n ->
    transform(sequence(0, 2), p -> transform(filter(sequence(-2, 2), s -> n * p div 3 + s >= 0), s ->
        xxhash64(n, p, substring(t, n * p div 3 + s + 1, n * (p + 1) div 3 - n * p div 3)))))))"""


def unresolved_titles(history: DataFrame, links: DataFrame, requests: DataFrame) -> DataFrame:
    """(title): distinct subjects of requests and targets of article links without an article."""
    asked = requests.select(normalize_subject("title").alias("title"))
    linked = article_links(links).select(F.col("pl_title").alias("title"))
    known = title_to_page(history)
    return asked.unionByName(linked).distinct().join(known, F.col("title") == known["h_title"], "left_anti")


def suggest_titles(history: DataFrame, links: DataFrame, requests: DataFrame, k: int = 3, max_edits: int = 2) -> DataFrame:
    """(title, rank, suggestion, page_id, distance): the k article titles nearest to each
    unresolved title and at most max_edits (up to 2) insertions, deletions or replacements
    of a character away, whatever their case; equal distances in order of the title."""
    if not 0 <= max_edits <= 2:
        raise ValueError("max_edits must be 0, 1 or 2")
    titles = title_to_page(history).select(F.col("h_title").alias("suggestion"), "page_id", F.lower("h_title").alias("t"))
    wanted = unresolved_titles(history, links, requests).withColumn("t", F.lower("title"))
    short = F.expr(f"IF(length(t) <= {_SHORT}, {_SHORTENED}, {_PIECES})")
    sought = F.expr(f"concat(IF(length(t) <= {_SHORT} + 2, {_SHORTENED}, array()), {_SOUGHT})")
    # A small table of titles has an index hundreds of times its size, which Spark can't foresee
    # when it picks a join; without the hint it gathers the whole index in the driver to broadcast it.
    index = titles.select("suggestion", "page_id", F.explode(F.array_distinct(short)).alias("key")).hint("merge")
    pairs = wanted.select("title", F.explode(F.array_distinct(sought)).alias("key")).join(index, "key") \
        .select("title", "suggestion", "page_id").distinct()
    distance = F.levenshtein(F.lower("title"), F.lower("suggestion"), max_edits)
    order = Window.partitionBy("title").orderBy("distance", "suggestion")
    return pairs.withColumn("distance", distance).where("distance >= 0").withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= k).select("title", "rank", "suggestion", "page_id", "distance")
