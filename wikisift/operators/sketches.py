"""Distinct counts, heavy hitters, quantiles and set similarity in bounded memory.
Where the exact answer costs no more than a sketch, it is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wikisift.functions.contributors import is_human
from wikisift.operators.activity import editor_pages, revision_leaves
from wikisift.operators.revisions import article_pages


def approx_distinct_editors(history: DataFrame) -> DataFrame:
    """(page_id, n_editors_est): the number of distinct human names per article,
    for articles with any. A page's revisions all stand in its row, so names are
    counted there exactly and only the numbers move, to fold copies."""
    human = F.filter("h_revisions.r_contributor", lambda c: is_human(c["r_username"], c["r_contributor_id"]))
    names = F.array_distinct(F.transform(human, lambda c: c["r_username"]))
    return article_pages(history).select(F.col("h_id").alias("page_id"), F.size(names).cast("double").alias("n_editors_est")) \
        .where("n_editors_est > 0").dropDuplicates(["page_id"])


def approx_top_contributors(history: DataFrame, k: int = 20) -> DataFrame:
    """(contributeur, quantite_est): the k human names with the most article
    revisions. Counts are combined map-side per name (memory grows with the
    number of names, not of revisions) and the k largest are kept per task
    before one merge, so the estimates are the exact counts."""
    revs = revision_leaves(article_pages(history)).where(is_human("r_username", "r_contributor_id"))
    counts = revs.groupBy(F.col("r_username").alias("contributeur")).agg(
        F.count(F.lit(1)).cast("double").alias("quantite_est"))
    return counts.orderBy(F.desc("quantite_est"), F.asc("contributeur")).limit(k)


def approx_revision_size_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(h_namespace, p50, p90, p99) of revision sizes (-911 excluded), each
    (h_id, r_id) once. percentile_approx keeps a bounded summary per group
    with rank error at most n/accuracy and returns sizes present in the data.
    Copies are folded on the pages' lists of sizes."""
    sizes = history.select("h_namespace", "h_id", F.col("h_revisions.r_text.r_text_bytes").alias("sizes")).dropDuplicates(["h_id"])
    revs = sizes.select("h_namespace", F.explode("sizes").alias("r_text_bytes")).where(F.col("r_text_bytes") != -911)
    q = F.percentile_approx("r_text_bytes", [0.5, 0.9, 0.99], accuracy)
    return revs.groupBy("h_namespace").agg(q.alias("q")).select(
        "h_namespace", F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))


def similar_contributors(history: DataFrame, min_pages: int = 5, min_jaccard: float = 0.4,
                         bands: int = 40, rows_per_band: int = 4) -> DataFrame:
    """(name_a, name_b, jaccard): pairs of human names whose sets of edited
    articles have Jaccard similarity >= min_jaccard, for names with at least
    min_pages articles.

    MinHash with locality-sensitive banding: each name gets bands x rows
    min-hashes of its article set (one aggregation), names that agree on all
    rows of some band become candidates, and each candidate's Jaccard is then
    computed exactly from the article sets. Two names collide in a band with
    probability J^rows, so a pair with Jaccard 0.6 is a candidate with
    probability 1 - (1 - 0.6^4)^40 > 0.99, while names that only share a hub
    page (J near 0.1) collide with probability about 0.004: four rows per
    band keep a hub's many editors from turning into a quadratic candidate
    list. Candidates whose set sizes alone bound their Jaccard below
    min_jaccard (min/max size) are dropped before the exact check."""
    pairs = editor_pages(history)
    sizes = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    members = pairs.join(sizes, "name", "left_semi")
    n_hash = bands * rows_per_band
    hashes = [F.min(F.xxhash64(F.lit(i), F.col("page_id"))).alias(f"h{i}") for i in range(n_hash)]
    sig = members.groupBy("name").agg(*hashes).join(sizes, "name")
    band_keys = F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"h{b * rows_per_band + r}") for r in range(rows_per_band)]).alias("key"))
        for b in range(bands)])
    buckets = sig.select("name", "n", F.explode(band_keys).alias("bk")).select("name", "n", "bk.band", "bk.key")
    left = buckets.select(F.col("name").alias("name_a"), F.col("n").alias("na"), "band", "key")
    right = buckets.select(F.col("name").alias("name_b"), F.col("n").alias("nb"), "band", "key")
    size_bound = F.least("na", "nb") >= F.lit(min_jaccard) * F.greatest("na", "nb")
    cand = left.join(right, ["band", "key"]).where((F.col("name_a") < F.col("name_b")) & size_bound) \
        .select("name_a", "name_b", "na", "nb").distinct()
    # exact intersection sizes of the candidate pairs
    ma = members.select(F.col("name").alias("name_a"), "page_id")
    mb = members.select(F.col("name").alias("name_b"), "page_id")
    inter = cand.join(ma, "name_a").join(mb, ["name_b", "page_id"]) \
        .groupBy("name_a", "name_b", "na", "nb").agg(F.count(F.lit(1)).alias("i"))
    scored = inter.select(
        "name_a", "name_b",
        (F.col("i") / (F.col("na") + F.col("nb") - F.col("i"))).cast("double").alias("jaccard"))
    return scored.where(F.col("jaccard") >= min_jaccard)
