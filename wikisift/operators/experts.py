"""Expert search: the human contributors with the most revisions on a
subject article and on the articles one link away from it.

Two plan shapes share the same semantics:

* one subject (find_experts and its steps): the subject is one row, so it
  is broadcast; the link table is filtered to the subject's title and id
  and the neighbourhood's pages are picked before any revision is
  exploded, so only a handful of page rows are ever unnested.
* many subjects at once (experts_for_requests): every subject's
  neighbourhood is a set of (subject, page) pairs built from the link
  table; per-page contributor counts are pre-aggregated once and sent to
  the groups of subjects that need them, where they are summed for one
  subject at a time. A hub page sits in many neighbourhoods and has many
  editors: that product is never stored or moved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from wikisift.config import ensure_checkpoint_dir
from wikisift.functions.contributors import is_human
from wikisift.functions.timefmt import month_index
from wikisift.functions.titles import normalize_subject, upper_first
from wikisift.operators.hubs import join_in_cells
from wikisift.operators.links import (
    article_links, article_title_ids, inbound_links, on_inbound_pages, on_outbound_pages, outbound_links,
    title_to_page)
from wikisift.operators.revisions import (
    ARTICLE_REVISIONS_CTE_SQL, HUMAN_RULE_SQL, article_pages, human_revisions, page_copies, with_revision_fields)
from wikisift.sources.lake import kept


def find_subject(history: DataFrame, title: str) -> DataFrame:
    """(pid, ptitle): the article whose title equals the typed title with
    '_' made spaces, smallest h_id if several; no row when there is none.
    The title is a literal, so the match is pushed into the scan."""
    subject_title = F.translate(F.lit(title), "_", " ")
    return (article_pages(history).where(F.col("h_title") == subject_title)
            .groupBy(F.col("h_title").alias("ptitle"))
            .agg(F.min("h_id").alias("pid"))
            .select("pid", "ptitle"))


def subject_links(links: DataFrame, subject: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(inbound pl_from, outbound pl_title) of the subject's article links."""
    return inbound_links(links, subject), outbound_links(links, subject)


def subject_neighbourhood(history: DataFrame, links: DataFrame, title: str) -> DataFrame:
    """(page_id): distinct article ids that are the subject, link to the
    subject's title, or carry a title the subject links to."""
    subject = find_subject(history, title)
    inbound, outbound = subject_links(links, subject)
    arts = article_pages(history).select("h_id", "h_title")
    via_self = subject.select(F.col("pid").alias("page_id"))
    via_in = on_inbound_pages(arts, inbound).select(F.col("h_id").alias("page_id"))
    via_out = on_outbound_pages(arts, outbound).select(F.col("h_id").alias("page_id"))
    return via_self.unionByName(via_in).unionByName(via_out).distinct()


def neighbourhood_revisions(history: DataFrame, links: DataFrame, title: str) -> DataFrame:
    """(page_id, page_title, contributor): human revisions of every stored
    article row in the subject's neighbourhood. Pages are chosen before
    their revision lists are unnested."""
    nb = subject_neighbourhood(history, links, title)
    rows = article_pages(history).join(nb, F.col("h_id") == nb["page_id"], "left_semi")
    return human_revisions(rows)


def inbound_page_revisions(history: DataFrame, links: DataFrame, title: str) -> DataFrame:
    """Human revisions of the article rows that link to the subject."""
    subject = find_subject(history, title)
    inbound, _ = subject_links(links, subject)
    return human_revisions(on_inbound_pages(article_pages(history), inbound))


def outbound_page_revisions(history: DataFrame, links: DataFrame, title: str) -> DataFrame:
    """Human revisions of the article rows whose title the subject links to."""
    subject = find_subject(history, title)
    _, outbound = subject_links(links, subject)
    return human_revisions(on_outbound_pages(article_pages(history), outbound))


def count_by_contributor(revisions: DataFrame) -> DataFrame:
    """(contributeur, quantite): revisions per contributor name; every
    revision weighs 1. Partial counts are combined map-side."""
    return revisions.groupBy(F.col("contributor").alias("contributeur")) \
        .agg(F.count(F.lit(1)).alias("quantite"))


def global_row_number(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """df with a 1-based position in the total order `order`, computed
    without gathering the rows in one task: rows are range-partitioned by
    the order, numbered within their partition, and shifted by the number of
    rows in earlier partitions (a table of one row per partition). Both come
    from one checkpointed copy: ranges are drawn from a sample, so a second
    shuffle could cut them elsewhere."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return local.join(F.broadcast(offsets), "_part") \
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")) \
        .drop("_part", "_local", "_offset")


def rank_contributors(counts: DataFrame) -> DataFrame:
    """(rank, contributeur, quantite) by quantite descending, then name
    ascending in code-point order; ranks are not shared. The numbering is
    distributed (see global_row_number)."""
    ranked = global_row_number(counts, [F.desc("quantite"), F.asc("contributeur")])
    return ranked.select("rank", "contributeur", "quantite")


def top_contributors(counts: DataFrame, k: int = 3) -> DataFrame:
    """The first k rows of the ranking: a top-k that keeps k rows per task
    before a single merge (no global sort)."""
    return counts.orderBy(F.desc("quantite"), F.asc("contributeur")).limit(k)


def find_experts(history: DataFrame, links: DataFrame, title: str, k: int = 3) -> DataFrame:
    """(contributeur, quantite): the top-k human contributors over the
    subject's one-hop neighbourhood; no rows for an unknown subject."""
    return top_contributors(count_by_contributor(neighbourhood_revisions(history, links, title)), k)


def subject_ranking(history: DataFrame, links: DataFrame, title: str) -> DataFrame:
    """(rank, contributeur, quantite): the full ranking behind find_experts."""
    return rank_contributors(count_by_contributor(neighbourhood_revisions(history, links, title)))


# ---------------------------------------------------------------- many subjects

def page_contributor_counts(stored: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """(page_id, contributor, n): human revisions per page and name, over every
    stored row given (a repeated row counts again). Pre-aggregated so later
    joins carry one row per (page, name), not one per revision.

    pages, when given, is a (page_id) frame: only those pages are unnested (a
    semi-join on the narrow id set, broadcast by adaptive execution when it
    measures it small)."""
    if pages is not None:
        ids = pages.select("page_id").distinct()
        stored = stored.join(ids, stored["h_id"] == ids["page_id"], "left_semi")
    revs = human_revisions(stored)
    return revs.groupBy("page_id", "contributor").agg(F.count(F.lit(1)).alias("n"))


def resolve_subjects(history: DataFrame, subjects: DataFrame) -> DataFrame:
    """(subject_key, pid, ptitle) from (subject_key, subject_title): the
    smallest article id with exactly that title; unknown titles drop out."""
    ids = article_pages(history).groupBy("h_title").agg(F.min("h_id").alias("pid"))
    return subjects.join(ids, subjects["subject_title"] == ids["h_title"]) \
        .select("subject_key", "pid", F.col("h_title").alias("ptitle"))


def neighbourhood_pairs(history: DataFrame, links: DataFrame, resolved: DataFrame) -> DataFrame:
    """(subject_key, page_id): distinct neighbourhood members of every
    resolved subject. Built from distinct article edges, so repeated links
    never multiply pairs."""
    edges = article_links(links).select("pl_from", "pl_title").distinct()
    ids = article_title_ids(history)
    article_ids = ids.select("h_id")
    self_pairs = resolved.select("subject_key", F.col("pid").alias("page_id"))
    inbound = (resolved.join(edges, resolved["ptitle"] == edges["pl_title"])
               .select("subject_key", F.col("pl_from").alias("page_id"))
               .join(article_ids, F.col("page_id") == article_ids["h_id"], "left_semi"))
    outbound = (resolved.join(edges, resolved["pid"] == edges["pl_from"])
                .join(ids, F.col("pl_title") == ids["h_title"])
                .select("subject_key", F.col("h_id").alias("page_id")))
    return self_pairs.unionByName(inbound).unionByName(outbound).distinct()


def top_k_per_key(counts: DataFrame, key: str, k: int) -> DataFrame:
    """(key, rank, contributeur, quantite) for the first k names per key by
    count descending, name ascending. row_number <= k is planned as a window
    group limit, which trims each partition before the shuffle."""
    w = Window.partitionBy(key).orderBy(F.desc("quantite"), F.asc("contributeur"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")) \
        .where(F.col("rank") <= k).select(key, "rank", "contributeur", "quantite")


def _leading_names(group: pa.Table, k: int) -> pa.Table:
    """The first k names of each subject in a group. Each row holds a page's names, their
    counts, and the subjects that have the page. Sums are kept for one subject at a time."""
    subjects, names, counts = (group[c].combine_chunks() for c in ("subjects", "names", "counts"))
    coded = names.flatten().dictionary_encode()
    in_order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(in_order), np.int64)
    place[in_order] = np.arange(len(in_order))
    codes, n = place[coded.indices.to_numpy()], counts.flatten().to_numpy()
    ends = np.cumsum(pc.list_value_length(names).to_numpy())
    pages = [slice(start, end) for start, end in zip([0, *ends[:-1]], ends)]
    of, page = subjects.flatten().to_numpy(), pc.list_parent_indices(subjects).to_numpy()
    by_subject = np.argsort(of, kind="stable")
    keys, starts = np.unique(of[by_subject], return_index=True)
    sums, found = np.zeros(len(in_order), np.int64), []
    for key, own in zip(keys, np.split(page[by_subject], starts[1:])):
        at = np.concatenate([codes[pages[p]] for p in own])
        np.add.at(sums, at, np.concatenate([n[pages[p]] for p in own]))
        left = sums[at]
        for rank in range(1, k + 1):
            most = left.max(initial=0)
            if not most:
                break
            first = at[left == most].min()
            found.append((key, rank, first, most))
            left[at == first] = 0
        sums[at] = 0
    key, rank, first, most = np.array(found, np.int64).reshape(-1, 4).T
    return pa.table({"subject_key": key, "rank": rank.astype(np.int32),
                     "contributeur": coded.dictionary.take(pa.array(in_order[first])), "quantite": most})


def experts_on_pages(pairs: DataFrame, per_page: DataFrame, k: int, many: int = 10_000, groups: int = 256) -> DataFrame:
    """(subject_key, rank, contributeur, quantite): the first k names of each
    subject by their revisions on all of its pages.
    pairs: (subject_key, page_id), read several times, so best a stored table;
    per_page: (page_id, contributor, n).

    Subjects are dealt into groups, and a page's names travel once to each group that
    needs them, not once per subject: a hub page is in nearly every neighbourhood. There
    the counts are summed subject by subject, so a name on a hub never becomes a row for
    every subject. The number of groups is fixed, as a hub's names grow with the wiki.
    A subject with over `many` pages would be too much for one group; its counts are
    summed per task before they move."""
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = pairs.groupBy("subject_key").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") > many).select("subject_key")
    subjects = pairs.join(large, "subject_key", "left_anti") \
        .groupBy("page_id", F.pmod(F.xxhash64("subject_key"), F.lit(groups)).alias("group")) \
        .agg(F.collect_list("subject_key").alias("subjects"))
    names = per_page.groupBy("page_id").agg(F.collect_list(F.struct("contributor", "n")).alias("names"))
    grouped = subjects.join(names, "page_id") \
        .select("group", "subjects", F.col("names.contributor").alias("names"), F.col("names.n").alias("counts")) \
        .repartition(parts, "group").groupBy("group").applyInArrow(
            lambda group: _leading_names(group, k), "subject_key long, rank int, contributeur string, quantite long")
    spread = join_in_cells(pairs.join(large, "subject_key", "left_semi"), per_page, ["page_id"], "subject_key", "contributor") \
        .groupBy("subject_key", F.col("contributor").alias("contributeur")).agg(F.sum("n").cast("bigint").alias("quantite"))
    return grouped.unionByName(top_k_per_key(spread, "subject_key", k))


def experts_all_articles(history: DataFrame, links: DataFrame, k: int = 3) -> DataFrame:
    """(subject_id, rank, contributeur, quantite): every distinct article
    title as subject, subject_id its smallest h_id."""
    subjects = title_to_page(history).select(
        F.col("page_id").alias("subject_key"), F.col("page_id").alias("pid"), F.col("h_title").alias("ptitle"))
    pairs = kept(neighbourhood_pairs(history, links, subjects), "neighbourhoods")
    top = experts_on_pages(pairs, page_contributor_counts(article_pages(history)), k)
    return top.withColumnRenamed("subject_key", "subject_id")


def experts_for_requests(history: DataFrame, links: DataFrame, asked: DataFrame, k: int = 3) -> DataFrame:
    """(request_id, rank, page_id, contributeur, quantite) for each row
    (request_id, page_id, page_title) of asked: what find_experts gives for that
    article. Each article is searched once, however many requests lead to it, and
    revision lists are unnested only for pages in some neighbourhood."""
    subjects = asked.select(F.col("page_id").alias("subject_key"), F.col("page_id").alias("pid"),
                            F.col("page_title").alias("ptitle")).distinct()
    pairs = kept(neighbourhood_pairs(history, links, subjects), "neighbourhoods")
    top = experts_on_pages(pairs, page_contributor_counts(article_pages(history), pairs), k)
    return asked.join(top, asked["page_id"] == top["subject_key"]) \
        .select("request_id", "rank", "page_id", "contributeur", "quantite")


def normalized_requests(requests: DataFrame) -> DataFrame:
    """(request_id, subject): each typed title with '_' made spaces."""
    return requests.select("request_id", normalize_subject("title").alias("subject"))


def find_experts_batch(history: DataFrame, links: DataFrame, requests: DataFrame,
                       k: int = 3) -> DataFrame:
    """(request_id, rank, contributeur, quantite): the expert search for every
    request. Each distinct subject is searched once, then fanned back out to
    its requests, so a hub asked a thousand times costs one search."""
    ids = title_to_page(history).withColumnRenamed("h_title", "page_title")
    asked = normalized_requests(requests).join(ids, F.col("subject") == F.col("page_title"))
    return experts_for_requests(history, links, asked, k).drop("page_id")


def experts_in_any_namespace(history: DataFrame, links: DataFrame, requests: DataFrame, k: int = 3) -> DataFrame:
    """(request_id, rank, contributeur, quantite): the expert search for subjects of
    any namespace, such as user and project pages: over the page itself and the
    articles that link to it or that it links to. Links name a page outside the
    article namespace without the prefix up to its first colon."""
    pages = history.groupBy("h_title").agg(F.min_by(F.struct("h_id", "h_namespace"), "h_id").alias("p"))
    asked = normalized_requests(requests).join(pages, F.col("subject") == F.col("h_title"))
    bare = F.expr("CASE WHEN p.h_namespace = 0 OR instr(h_title, ':') = 0 THEN h_title"
                  " ELSE substring(h_title, instr(h_title, ':') + 1) END")
    subjects = asked.select(F.col("p.h_id").alias("subject_key"), F.col("p.h_namespace").alias("namespace"),
                            bare.alias("link_title")).distinct()
    ids = article_title_ids(history)
    inbound = links.where("pl_from_namespace = 0").select("pl_from", "pl_namespace", "pl_title").distinct() \
        .join(subjects, (F.col("pl_title") == F.col("link_title")) & (F.col("pl_namespace") == F.col("namespace"))) \
        .join(ids.select("h_id").distinct(), F.col("pl_from") == F.col("h_id"), "left_semi") \
        .select("subject_key", F.col("pl_from").alias("page_id"))
    outbound = links.where("pl_namespace = 0").select("pl_from", "pl_from_namespace", "pl_title").distinct() \
        .join(subjects, (F.col("pl_from") == F.col("subject_key")) & (F.col("pl_from_namespace") == F.col("namespace"))) \
        .join(ids, F.col("pl_title") == F.col("h_title")).select("subject_key", F.col("h_id").alias("page_id"))
    pairs = kept(subjects.select("subject_key", F.col("subject_key").alias("page_id"))
                 .unionByName(inbound).unionByName(outbound).distinct(), "neighbourhoods")
    top = experts_on_pages(pairs, page_contributor_counts(history, pairs), k)
    return asked.join(top, F.col("p.h_id") == F.col("subject_key")).select("request_id", "rank", "contributeur", "quantite")


def expert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(subject_id, contributeur, rank_before, rank_after, quantite_before,
    quantite_after) for every name whose rank among an article's experts differs
    between two results of experts_all_articles; null on the side where it has none."""
    def side(top: DataFrame, name: str) -> DataFrame:
        return top.select("subject_id", "contributeur", F.col("rank").alias(f"rank_{name}"),
                          F.col("quantite").alias(f"quantite_{name}"))
    both = side(before, "before").join(side(after, "after"), ["subject_id", "contributeur"], "full_outer")
    return both.where(~F.col("rank_before").eqNullSafe(F.col("rank_after"))) \
        .select("subject_id", "contributeur", "rank_before", "rank_after", "quantite_before", "quantite_after")


def page_month_contributor_counts(history: DataFrame, pages: DataFrame) -> DataFrame:
    """(page_id, contributor, month, n): human revisions per article, name and
    UTC calendar month (month_index), for the articles in pages (page_id).
    A repeated page row counts again; a revision without a timestamp has a
    null month. Pre-aggregated so that a hub page carries one row per
    (name, month), not one per revision."""
    arts = article_pages(history)
    ids = pages.select("page_id").distinct()
    arts = arts.join(ids, arts["h_id"] == ids["page_id"], "left_semi")
    revs = arts.select(
        F.col("h_id").alias("page_id"),
        F.explode(F.arrays_zip(F.col("h_revisions.r_timestamp").alias("ts"),
                               F.col("h_revisions.r_contributor").alias("c"))).alias("z"))
    human = revs.where(is_human("z.c.r_username", "z.c.r_contributor_id"))
    return human.groupBy("page_id", F.col("z.c.r_username").alias("contributor"),
                         month_index("z.ts").alias("month")) \
        .agg(F.count(F.lit(1)).alias("n"))


def recent_experts_batch(history: DataFrame, links: DataFrame, requests: DataFrame,
                         months: int = 12, k: int = 3) -> DataFrame:
    """(request_id, rank, contributeur, quantite): the expert search for every
    request, counting only human revisions made in the `months` whole UTC
    calendar months before the month of the request. It names who has been
    active on the subject lately rather than over all history; a request
    with no revision in its window gets no rows.

    Requests on the same subject in the same month share one search: the
    subject key is (subject, request month), so a title asked a thousand
    times in a month costs one neighbourhood. Revision counts are
    pre-aggregated per (page, name, month), and each neighbourhood pair is
    expanded into the months of its window so that the join key is
    (page, month): only rows inside a window are produced, and a hub
    page's counts are spread over its months."""
    if months < 1:
        raise ValueError("months must be at least 1")
    reqs = requests.select("request_id", normalize_subject("title").alias("subject"),
                           month_index(F.unix_seconds("requested_at")).alias("req_month"))
    subjects = reqs.select(F.struct("subject", "req_month").alias("subject_key"),
                           F.col("subject").alias("subject_title")).distinct()
    pairs = neighbourhood_pairs(history, links, resolve_subjects(history, subjects))
    per_month = page_month_contributor_counts(history, pairs)
    req_month = F.col("subject_key.req_month")
    windows = pairs.select("subject_key", "page_id", F.explode(
        F.sequence(req_month - F.lit(months), req_month - F.lit(1))).alias("month"))
    joined = join_in_cells(windows, per_month, ["page_id", "month"], "subject_key", "contributor")
    counts = joined.groupBy("subject_key", F.col("contributor").alias("contributeur")) \
        .agg(F.sum("n").cast("bigint").alias("quantite"))
    top = top_k_per_key(counts, "subject_key", k)
    return reqs.join(top, (reqs["subject"] == top["subject_key.subject"])
                     & (reqs["req_month"] == top["subject_key.req_month"])) \
        .select("request_id", "rank", "contributeur", "quantite")


def resolve_expert_requests(history: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, subject, page_id): the subject article of every request,
    page_id null when the title matches no article."""
    reqs = normalized_requests(requests)
    ids = article_pages(history).groupBy("h_title").agg(F.min("h_id").alias("page_id"))
    return reqs.join(ids, reqs["subject"] == ids["h_title"], "left") \
        .select("request_id", "subject", "page_id")


# Rules tried, in order, when a typed title is matched to an article.
MATCH_RULES = ("exact", "first_letter", "case_folded", "talk_article")
TALK_NAMESPACE = 1


def resolve_subjects_leniently(history: DataFrame, subjects: DataFrame) -> DataFrame:
    """(subject, page_id, page_title, matched_by) for each distinct subject
    title that names an article under some rule: the title exactly, else
    with its first letter upper-cased (how the wiki stores titles), else
    equal when both are lower-cased, else, for a talk-page title
    '<prefix>:<rest>', the article rest (exactly or with its first letter
    upper-cased) that the talk page discusses. Talk prefixes are learnt
    from the talk-namespace titles of the history, so no wiki language is
    assumed. Among several articles under the same rule the smallest title
    in code-point order wins; page_id is that title's smallest id. Subjects
    matching nothing drop out.

    Equi-joins only: on the lower-cased title, and on the article title a
    talk subject points to; each subject meets a handful of articles,
    never all titles."""
    arts = article_pages(history)
    ids = arts.groupBy("h_title").agg(F.min("h_id").alias("pid"))
    subs = subjects.select("subject").distinct()
    folded = ids.withColumn("fold", F.lower("h_title"))
    rule = (F.when(F.col("h_title") == F.col("subject"), F.lit(0))
            .when(F.col("h_title") == upper_first("subject"), F.lit(1))
            .otherwise(F.lit(2)))
    by_case = subs.withColumn("fold", F.lower("subject")).join(folded, "fold") \
        .select("subject", "h_title", "pid", rule.alias("rule"))
    talk_prefixes = history.where((F.col("h_namespace") == TALK_NAMESPACE) & F.col("h_title").contains(":")) \
        .select(F.substring_index("h_title", ":", 1).alias("prefix")).distinct()
    talk = subs.where(F.col("subject").contains(":")) \
        .withColumn("prefix", F.substring_index("subject", ":", 1)) \
        .join(talk_prefixes, "prefix", "left_semi") \
        .withColumn("rest", F.col("subject").substr(F.length("prefix") + F.lit(2), F.length("subject")))
    wanted = talk.select("subject", F.explode(F.array_distinct(
        F.array(F.col("rest"), upper_first("rest")))).alias("h_title"))
    by_talk = wanted.join(ids, "h_title").select("subject", "h_title", "pid", F.lit(3).alias("rule"))
    cand = by_case.unionByName(by_talk)
    w = Window.partitionBy("subject").orderBy("rule", "h_title")
    names = F.array(*[F.lit(r) for r in MATCH_RULES])
    return cand.withColumn("k", F.row_number().over(w)).where(F.col("k") == 1).select(
        "subject", F.col("pid").alias("page_id"), F.col("h_title").alias("page_title"),
        F.element_at(names, F.col("rule") + 1).alias("matched_by"))


def resolve_requests_leniently(history: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, subject, page_id, page_title, matched_by) for every
    request; the last three are null when no rule finds an article. Each
    distinct subject is resolved once and fanned back out to its requests."""
    reqs = normalized_requests(requests)
    found = resolve_subjects_leniently(history, reqs)
    return reqs.join(found, "subject", "left") \
        .select("request_id", "subject", "page_id", "page_title", "matched_by")


def find_experts_batch_lenient(history: DataFrame, links: DataFrame, requests: DataFrame,
                               k: int = 3) -> DataFrame:
    """(request_id, rank, contributeur, quantite): the batch expert search
    with subjects resolved by resolve_subjects_leniently, so a request typed
    in lower case still finds its article. Requests that name an article
    exactly get the same answer as find_experts_batch."""
    reqs = normalized_requests(requests)
    asked = reqs.join(resolve_subjects_leniently(history, reqs), "subject")
    return experts_for_requests(history, links, asked, k).drop("page_id")


def contributors_per_article(history: DataFrame) -> DataFrame:
    """(page_id, contributeur, quantite): human revisions of every article per name. A
    page stored twice counts once.

    Counts are summed over all stored rows per (page, name) and divided by
    the page's number of copies (identical rows contribute equally), so no
    nested page row is shuffled to de-duplicate it."""
    arts = article_pages(history)
    human = arts.select("h_id", F.explode("h_revisions.r_contributor").alias("c")) \
        .where(is_human("c.r_username", "c.r_contributor_id"))
    totals = human.groupBy("h_id", F.col("c.r_username").alias("contributeur")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return totals.join(page_copies(arts), "h_id").select(
        F.col("h_id").alias("page_id"), "contributeur",
        (F.col("n") / F.col("copies")).cast("bigint").alias("quantite"))


def experts_per_article(history: DataFrame, k: int = 3) -> DataFrame:
    """(page_id, rank, contributeur, quantite): top-k human contributors of
    every article on that page alone. The ranking window reuses the page
    partitioning of the counts."""
    return top_k_per_key(contributors_per_article(history), "page_id", k)


def expert_succession(history: DataFrame) -> DataFrame:
    """(page_id, lead_no, contributeur, lead_start, lead_end, quantite): who led each
    article's human revisions, from when to when, and with how many on taking the lead.

    Revisions count in order of time, id and stored order; in a tie the leader stays. So
    a lead passes on with a revision that brings its author more than anybody had before.
    A page stored twice counts once, and is moved as one row."""
    pages = with_revision_fields(article_pages(history), "r_id", "r_timestamp", "r_contributor") \
        .select("h_id", "h_revisions").dropDuplicates(["h_id"])
    revs = pages.select(F.col("h_id").alias("page_id"), F.posexplode("h_revisions").alias("pos", "r")) \
        .where(is_human("r.r_contributor.r_username", "r.r_contributor.r_contributor_id")) \
        .select("page_id", F.col("r.r_contributor.r_username").alias("contributeur"), F.col("r.r_timestamp").alias("lead_start"),
                F.struct("r.r_timestamp", "r.r_id", "pos").alias("at"))
    in_time = Window.partitionBy("page_id").orderBy("at")
    counted = revs.withColumn("quantite", F.row_number().over(Window.partitionBy("page_id", "contributeur").orderBy("at")).cast("bigint"))
    records = counted.withColumn("most", F.max("quantite").over(in_time.rowsBetween(Window.unboundedPreceding, -1))) \
        .where(F.col("most").isNull() | (F.col("quantite") > F.col("most")))
    leads = records.withColumn("previous", F.lag("contributeur").over(in_time)) \
        .where(F.col("previous").isNull() | (F.col("previous") != F.col("contributeur")))
    return leads.select("page_id", F.row_number().over(in_time).alias("lead_no"), "contributeur", "lead_start",
                        F.lead("lead_start").over(in_time).alias("lead_end"), "quantite")


def expert_leaderboard(history: DataFrame, k: int = 3) -> DataFrame:
    """(contributeur, n_articles_first, n_articles_top): for every human name
    that is among the top k contributors of some article (by revisions on
    that page alone, as experts_per_article ranks them), on how many
    articles it ranks first and on how many it is in the top k. The
    per-page ranking is a window limit; the counts per name combine
    map-side."""
    top = experts_per_article(history, k)
    return top.groupBy("contributeur").agg(
        F.count(F.when(F.col("rank") == 1, F.lit(1))).alias("n_articles_first"),
        F.count(F.lit(1)).alias("n_articles_top"))


# ------------------------------------------------ SQL stating the results
# DuckDB statements stating what the expert search returns. The subject is
# the title asked most often in expert_requests (ties: smallest title).

SUBJECT_CTES_SQL = f"""
asked AS (SELECT replace(title, '_', ' ') AS t, count(*) AS n FROM expert_requests GROUP BY 1),
subject_title AS (SELECT t FROM asked ORDER BY n DESC, t LIMIT 1),
subject AS (SELECT min(h_id) AS pid, h_title AS ptitle FROM wiki_history
            WHERE h_namespace = 0 AND h_title = (SELECT t FROM subject_title) GROUP BY h_title),
alinks AS (SELECT * FROM wiki_links WHERE pl_namespace = 0 AND pl_from_namespace = 0),
inbound AS (SELECT DISTINCT pl_from FROM alinks WHERE pl_title IN (SELECT ptitle FROM subject)),
outbound AS (SELECT DISTINCT pl_title FROM alinks WHERE pl_from IN (SELECT pid FROM subject)),
neighbourhood AS (
  SELECT pid AS page_id FROM subject
  UNION SELECT h_id FROM wiki_history WHERE h_namespace = 0 AND h_id IN (SELECT pl_from FROM inbound)
  UNION SELECT h_id FROM wiki_history WHERE h_namespace = 0 AND h_title IN (SELECT pl_title FROM outbound)),
{ARTICLE_REVISIONS_CTE_SQL},
human AS (SELECT page_id, page_title, contributor FROM article_revisions WHERE {HUMAN_RULE_SQL})"""

FIND_SUBJECT_SQL = f"WITH {SUBJECT_CTES_SQL}\nSELECT pid, ptitle FROM subject"

INBOUND_LINKS_SQL = f"WITH {SUBJECT_CTES_SQL}\nSELECT pl_from FROM inbound"

OUTBOUND_LINKS_SQL = f"WITH {SUBJECT_CTES_SQL}\nSELECT pl_title FROM outbound"

SUBJECT_NEIGHBOURHOOD_SQL = f"WITH {SUBJECT_CTES_SQL}\nSELECT page_id FROM neighbourhood"

INBOUND_PAGE_REVISIONS_SQL = f"""WITH {SUBJECT_CTES_SQL}
SELECT page_id, page_title, contributor FROM human WHERE page_id IN (SELECT pl_from FROM inbound)"""

OUTBOUND_PAGE_REVISIONS_SQL = f"""WITH {SUBJECT_CTES_SQL}
SELECT page_id, page_title, contributor FROM human WHERE page_title IN (SELECT pl_title FROM outbound)"""

NEIGHBOURHOOD_COUNTS_SQL = f"""WITH {SUBJECT_CTES_SQL},
counts AS (SELECT contributor AS contributeur, count(*) AS quantite FROM human
           WHERE page_id IN (SELECT page_id FROM neighbourhood) GROUP BY 1)"""

FIND_EXPERTS_SQL = NEIGHBOURHOOD_COUNTS_SQL + """
SELECT contributeur, quantite FROM counts ORDER BY quantite DESC, contributeur LIMIT 3"""

RANK_CONTRIBUTORS_SQL = NEIGHBOURHOOD_COUNTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY quantite DESC, contributeur) AS INTEGER) AS rank,
       contributeur, quantite FROM counts"""

COUNT_BY_CONTRIBUTOR_SQL = f"""WITH {ARTICLE_REVISIONS_CTE_SQL}
SELECT contributor AS contributeur, count(*) AS quantite FROM article_revisions
WHERE {HUMAN_RULE_SQL} GROUP BY 1"""

TOP_CONTRIBUTORS_SQL = COUNT_BY_CONTRIBUTOR_SQL + "\nORDER BY quantite DESC, contributeur LIMIT 3"

# Expert search for many subjects: neighbourhood pairs, then per-page counts.
MANY_SUBJECTS_CTES_SQL = f"""
alinks AS (SELECT DISTINCT pl_from, pl_title FROM wiki_links WHERE pl_namespace = 0 AND pl_from_namespace = 0),
arts AS (SELECT DISTINCT h_id, h_title FROM wiki_history WHERE h_namespace = 0),
title_ids AS (SELECT h_title, min(h_id) AS pid FROM arts GROUP BY h_title),
{ARTICLE_REVISIONS_CTE_SQL},
page_counts AS (SELECT page_id, contributor, count(*) AS n FROM article_revisions
                WHERE {HUMAN_RULE_SQL} GROUP BY 1, 2),
resolved AS (SELECT s.subject_key, t.pid, t.h_title AS ptitle FROM subjects s
             JOIN title_ids t ON s.subject_title = t.h_title),
pairs AS (
  SELECT subject_key, pid AS page_id FROM resolved
  UNION SELECT r.subject_key, l.pl_from FROM resolved r JOIN alinks l ON l.pl_title = r.ptitle
        WHERE l.pl_from IN (SELECT h_id FROM arts)
  UNION SELECT r.subject_key, a.h_id FROM resolved r JOIN alinks l ON l.pl_from = r.pid
        JOIN arts a ON a.h_title = l.pl_title),
totals AS (SELECT p.subject_key, c.contributor AS contributeur, sum(c.n) AS quantite
           FROM pairs p JOIN page_counts c ON c.page_id = p.page_id GROUP BY 1, 2),
ranked AS (SELECT subject_key, CAST(row_number() OVER (PARTITION BY subject_key
                  ORDER BY quantite DESC, contributeur) AS INTEGER) AS rank,
                  contributeur, CAST(quantite AS BIGINT) AS quantite FROM totals)"""

EXPERTS_ALL_ARTICLES_SQL = f"""WITH
subjects AS (SELECT DISTINCT h_title AS subject_key, h_title AS subject_title
             FROM wiki_history WHERE h_namespace = 0),
{MANY_SUBJECTS_CTES_SQL}
SELECT t.pid AS subject_id, r.rank, r.contributeur, r.quantite
FROM ranked r JOIN title_ids t ON t.h_title = r.subject_key WHERE r.rank <= 3"""

FIND_EXPERTS_BATCH_SQL = f"""WITH
reqs AS (SELECT request_id, replace(title, '_', ' ') AS subject FROM expert_requests),
subjects AS (SELECT DISTINCT subject AS subject_key, subject AS subject_title FROM reqs),
{MANY_SUBJECTS_CTES_SQL}
SELECT q.request_id, r.rank, r.contributeur, r.quantite
FROM reqs q JOIN ranked r ON r.subject_key = q.subject WHERE r.rank <= 3"""

EXPERTS_PER_ARTICLE_SQL = f"""WITH
pages AS (SELECT h_id, any_value(h_revisions) AS h_revisions FROM wiki_history
          WHERE h_namespace = 0 GROUP BY h_id),
revs AS (SELECT h_id AS page_id, rev.r_contributor.r_username AS contributor,
                rev.r_contributor.r_contributor_id AS contributor_id
         FROM (SELECT h_id, unnest(h_revisions) AS rev FROM pages)),
counts AS (SELECT page_id, contributor AS contributeur, count(*) AS quantite FROM revs
           WHERE {HUMAN_RULE_SQL} GROUP BY 1, 2),
ranked AS (SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id
                  ORDER BY quantite DESC, contributeur) AS INTEGER) AS rank, contributeur, quantite
           FROM counts)
SELECT page_id, rank, contributeur, quantite FROM ranked WHERE rank <= 3"""

EXPERT_SUCCESSION_SQL = f"""WITH
pages AS (SELECT h_id, any_value(h_revisions) AS h_revisions FROM wiki_history WHERE h_namespace = 0 GROUP BY h_id),
revs AS (SELECT h_id AS page_id, unnest(h_revisions) AS r, unnest(range(len(h_revisions))) AS pos FROM pages),
named AS (SELECT page_id, pos, r.r_id AS r_id, r.r_timestamp AS r_timestamp, r.r_contributor.r_username AS contributor,
                 r.r_contributor.r_contributor_id AS contributor_id FROM revs),
counted AS (SELECT *, row_number() OVER (PARTITION BY page_id, contributor ORDER BY r_timestamp, r_id, pos) AS n
            FROM named WHERE {HUMAN_RULE_SQL}),
records AS (SELECT *, max(n) OVER (PARTITION BY page_id ORDER BY r_timestamp, r_id, pos
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS most FROM counted),
leads AS (SELECT *, lag(contributor) OVER (PARTITION BY page_id ORDER BY r_timestamp, r_id, pos) AS previous
          FROM records WHERE most IS NULL OR n > most)
SELECT page_id, CAST(row_number() OVER life AS INTEGER) AS lead_no, contributor AS contributeur, r_timestamp AS lead_start,
       lead(r_timestamp) OVER life AS lead_end, n AS quantite
FROM leads WHERE previous IS NULL OR previous <> contributor
WINDOW life AS (PARTITION BY page_id ORDER BY r_timestamp, r_id, pos)"""

NORMALIZE_SUBJECT_SQL = """
SELECT request_id, replace(title, '_', ' ') AS subject FROM expert_requests"""

RESOLVE_EXPERT_REQUESTS_SQL = """
WITH ids AS (SELECT h_title, min(h_id) AS page_id FROM wiki_history WHERE h_namespace = 0 GROUP BY 1)
SELECT r.request_id, replace(r.title, '_', ' ') AS subject, i.page_id
FROM expert_requests r LEFT JOIN ids i ON i.h_title = replace(r.title, '_', ' ')"""

# Recent experts: per request, revisions of the whole months before the
# request's month only; months are counted from UTC dates.
RECENT_EXPERTS_BATCH_SQL = f"""WITH
reqs AS (SELECT request_id, replace(title, '_', ' ') AS subject,
                (SELECT year(d) * 12 + month(d) - 1 FROM (SELECT DATE '1970-01-01'
                   + CAST(floor(epoch(requested_at) / 86400) AS INTEGER) AS d)) AS req_month
         FROM expert_requests),
subjects AS (SELECT DISTINCT subject || '|' || req_month AS subject_key, subject AS subject_title,
                    req_month FROM reqs),
alinks AS (SELECT DISTINCT pl_from, pl_title FROM wiki_links WHERE pl_namespace = 0 AND pl_from_namespace = 0),
arts AS (SELECT DISTINCT h_id, h_title FROM wiki_history WHERE h_namespace = 0),
title_ids AS (SELECT h_title, min(h_id) AS pid FROM arts GROUP BY h_title),
revs AS (SELECT h_id AS page_id, rev.r_contributor.r_username AS contributor,
                rev.r_contributor.r_contributor_id AS contributor_id,
                DATE '1970-01-01' + CAST(floor(rev.r_timestamp / 86400) AS INTEGER) AS d
         FROM (SELECT h_id, unnest(h_revisions) AS rev FROM wiki_history WHERE h_namespace = 0)),
page_counts AS (SELECT page_id, contributor, year(d) * 12 + month(d) - 1 AS month, count(*) AS n
                FROM revs WHERE {HUMAN_RULE_SQL} GROUP BY 1, 2, 3),
resolved AS (SELECT s.subject_key, s.req_month, t.pid, t.h_title AS ptitle FROM subjects s
             JOIN title_ids t ON s.subject_title = t.h_title),
pairs AS (
  SELECT subject_key, req_month, pid AS page_id FROM resolved
  UNION SELECT r.subject_key, r.req_month, l.pl_from FROM resolved r JOIN alinks l ON l.pl_title = r.ptitle
        WHERE l.pl_from IN (SELECT h_id FROM arts)
  UNION SELECT r.subject_key, r.req_month, a.h_id FROM resolved r JOIN alinks l ON l.pl_from = r.pid
        JOIN arts a ON a.h_title = l.pl_title),
totals AS (SELECT p.subject_key, c.contributor AS contributeur, sum(c.n) AS quantite
           FROM pairs p JOIN page_counts c ON c.page_id = p.page_id
           WHERE c.month >= p.req_month - 12 AND c.month < p.req_month GROUP BY 1, 2),
ranked AS (SELECT subject_key, CAST(row_number() OVER (PARTITION BY subject_key
                  ORDER BY quantite DESC, contributeur) AS INTEGER) AS rank,
                  contributeur, CAST(quantite AS BIGINT) AS quantite FROM totals)
SELECT q.request_id, r.rank, r.contributeur, r.quantite
FROM reqs q JOIN ranked r ON r.subject_key = q.subject || '|' || q.req_month WHERE r.rank <= 3"""

# Lenient request resolution: exact title, else first letter upper-cased,
# else equal after lower-casing, else the article a talk-page title points
# to; smallest title wins within a rule.
LENIENT_CTES_SQL = """
reqs AS (SELECT request_id, replace(title, '_', ' ') AS subject FROM expert_requests),
lenient_ids AS (SELECT h_title, min(h_id) AS pid FROM wiki_history WHERE h_namespace = 0 GROUP BY h_title),
lenient_subs AS (SELECT DISTINCT subject FROM reqs),
talk_prefixes AS (SELECT DISTINCT split_part(h_title, ':', 1) AS prefix FROM wiki_history
                  WHERE h_namespace = 1 AND h_title LIKE '%:%'),
talk_rest AS (SELECT subject, substr(subject, length(split_part(subject, ':', 1)) + 2) AS rest
              FROM lenient_subs WHERE subject LIKE '%:%'
                AND split_part(subject, ':', 1) IN (SELECT prefix FROM talk_prefixes)),
lenient_cand AS (
  SELECT s.subject, i.h_title, i.pid,
         CASE WHEN i.h_title = s.subject THEN 0
              WHEN i.h_title = upper(left(s.subject, 1)) || substr(s.subject, 2) THEN 1
              ELSE 2 END AS rule
  FROM lenient_subs s JOIN lenient_ids i ON lower(i.h_title) = lower(s.subject)
  UNION ALL
  SELECT t.subject, i.h_title, i.pid, 3 AS rule
  FROM talk_rest t JOIN lenient_ids i
    ON i.h_title = t.rest OR i.h_title = upper(left(t.rest, 1)) || substr(t.rest, 2)),
best AS (SELECT subject, h_title, pid, rule FROM (
           SELECT *, row_number() OVER (PARTITION BY subject ORDER BY rule, h_title) AS k FROM lenient_cand)
         WHERE k = 1)"""

RESOLVE_REQUESTS_LENIENTLY_SQL = f"""WITH {LENIENT_CTES_SQL}
SELECT q.request_id, q.subject, b.pid AS page_id, b.h_title AS page_title,
       CASE b.rule WHEN 0 THEN 'exact' WHEN 1 THEN 'first_letter' WHEN 2 THEN 'case_folded'
                   WHEN 3 THEN 'talk_article' END AS matched_by
FROM reqs q LEFT JOIN best b ON b.subject = q.subject"""

FIND_EXPERTS_BATCH_LENIENT_SQL = f"""WITH {LENIENT_CTES_SQL},
subjects AS (SELECT subject AS subject_key, h_title AS subject_title FROM best),
{MANY_SUBJECTS_CTES_SQL}
SELECT q.request_id, r.rank, r.contributeur, r.quantite
FROM reqs q JOIN ranked r ON r.subject_key = q.subject WHERE r.rank <= 3"""

EXPERTS_IN_ANY_NAMESPACE_SQL = """WITH
pages AS (SELECT h_title, min(h_id) AS pid, arg_min(h_namespace, h_id) AS ns FROM wiki_history GROUP BY 1),
asked AS (SELECT s.request_id, p.pid, p.ns, CASE WHEN p.ns = 0 OR instr(p.h_title, ':') = 0 THEN p.h_title
                 ELSE substr(p.h_title, instr(p.h_title, ':') + 1) END AS t
          FROM subject_requests s JOIN pages p ON p.h_title = replace(s.title, '_', ' ')),
subjects AS (SELECT DISTINCT pid, ns, t FROM asked),
around AS (SELECT pid, pid AS near FROM subjects
           UNION SELECT s.pid, h.h_id FROM subjects s
                 JOIN wiki_links l ON l.pl_title = s.t AND l.pl_namespace = s.ns AND l.pl_from_namespace = 0
                 JOIN wiki_history h ON h.h_id = l.pl_from AND h.h_namespace = 0
           UNION SELECT s.pid, h.h_id FROM subjects s
                 JOIN wiki_links l ON l.pl_from = s.pid AND l.pl_from_namespace = s.ns AND l.pl_namespace = 0
                 JOIN wiki_history h ON h.h_title = l.pl_title AND h.h_namespace = 0),
edits AS (SELECT h_id, unnest(h_revisions).r_contributor AS c FROM wiki_history),
totals AS (SELECT a.pid, c.r_username AS contributeur, count(*) AS quantite FROM around a JOIN edits e ON e.h_id = a.near
           WHERE c.r_contributor_id <> -911 AND c.r_username NOT IN ('No name', 'script de conversion')
             AND lower(c.r_username) NOT LIKE '%bot%' GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY quantite DESC, contributeur) AS rank FROM totals)
SELECT a.request_id, CAST(r.rank AS INTEGER) AS rank, r.contributeur, r.quantite
FROM asked a JOIN ranked r ON r.pid = a.pid WHERE r.rank <= 3"""

EXPERT_LEADERBOARD_SQL = f"""WITH top AS ({EXPERTS_PER_ARTICLE_SQL})
SELECT contributeur, count(*) FILTER (WHERE rank = 1) AS n_articles_first, count(*) AS n_articles_top
FROM top GROUP BY contributeur"""
