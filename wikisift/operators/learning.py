"""Models learnt from editing behaviour with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window, functions as F

from wikisift.functions.contributors import MISSING_ID, MISSING_NAME, is_human
from wikisift.functions.timefmt import utc_date
from wikisift.operators.activity import revision_leaves
from wikisift.operators.experts import global_row_number, neighbourhood_pairs
from wikisift.operators.hubs import join_in_cells
from wikisift.operators.revisions import article_pages
from wikisift.sources.lake import kept

ACCOUNT_FEATURES = [
    "log_revisions", "log_pages", "revisions_per_page", "article_share",
    "log_edits_per_active_day", "log_span_days", "log_mean_gap", "night_share", "active_hour_spread",
    "comment_share", "log_mean_abs_delta",
]


def account_features(history: DataFrame) -> DataFrame:
    """One row per registered account (id not -911, a name): behaviour
    features that do not look at the name, and label = 1 when the name rule
    marks it a bot ('bot' in the lower-cased name).

    Every feature is an aggregate that combines map-side (counts, sums,
    sketches of distinct days and hours), so an account holding a third of
    all edits never gathers its rows in one task. Copies of a page are folded
    while its revisions are still one row; of comments, only whether there is
    one leaves the scan, of text sizes only their changes."""
    sizes = F.col("h_revisions.r_text.r_text_bytes")
    # Paired with the sizes one place later: looking each one up would read the whole list every time.
    before = F.slice(F.concat(F.array(F.lit(-911).cast("long")), sizes), F.lit(1), F.size(sizes))
    delta = F.zip_with(sizes, before, lambda size, last: F.when((size != -911) & (last != -911), F.abs(size - last)))
    z = F.arrays_zip(
        F.col("h_revisions.r_timestamp").alias("ts"), F.col("h_revisions.r_contributor").alias("c"),
        F.transform("h_revisions.r_comment", lambda c: c.isNotNull()).alias("comment"), delta.alias("delta"))
    # Pages are small until their revisions are unnested, so Spark would put them all in one task.
    parts = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    revs = history.select("h_namespace", "h_id", z.alias("z")).repartition(parts, "h_id").dropDuplicates(["h_id"]) \
        .select("h_namespace", "h_id", F.explode("z").alias("z")).select(
        "h_namespace", "h_id", "z.ts", F.col("z.c.r_username").alias("name"),
        F.col("z.c.r_contributor_id").alias("cid"), "z.comment", "z.delta")
    acct = revs.where((F.col("cid") != MISSING_ID) & (F.col("name") != MISSING_NAME))
    hour = F.floor(F.pmod(F.col("ts"), F.lit(86400)) / 3600)
    agg = acct.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("h_id").alias("pages"),
        F.avg((F.col("h_namespace") == 0).cast("double")).alias("article_share"),
        F.approx_count_distinct(utc_date("ts")).alias("days"),
        ((F.max("ts") - F.min("ts")) / 86400.0).alias("span_days"),
        F.avg((hour < 6).cast("double")).alias("night_share"),
        F.approx_count_distinct(hour).alias("hours"),
        F.avg(F.col("comment").cast("double")).alias("comment_share"), F.avg("delta").alias("mean_abs_delta"))
    return agg.select(
        F.col("name").alias("contributor"),
        F.log1p("n").alias("log_revisions"), F.log1p("pages").alias("log_pages"),
        (F.col("n") / F.col("pages")).alias("revisions_per_page"), "article_share",
        F.log1p(F.col("n") / F.col("days")).alias("log_edits_per_active_day"),
        F.log1p("span_days").alias("log_span_days"),
        F.log1p(F.when(F.col("n") > 1, F.col("span_days") * 86400.0 / (F.col("n") - 1))
                .otherwise(F.lit(0.0))).alias("log_mean_gap"),
        "night_share", (F.col("hours") / 24.0).alias("active_hour_spread"), "comment_share",
        F.log1p(F.coalesce("mean_abs_delta", F.lit(0.0))).alias("log_mean_abs_delta"),
        F.lower("name").contains("bot").cast("double").alias("label"))


def bot_account_classifier(history: DataFrame, test_share: float = 0.25, seed: int = 7) -> DataFrame:
    """(contributor, label, p_bot, predicted, is_test): a logistic regression
    on behaviour features, trained on accounts the name rule labels, with a
    held-out share of accounts (chosen by a hash of the name) for measuring
    it. Bots are few, so both labels weigh the same in training, and the
    regularisation strength is the one with the largest area under the
    precision-recall curve in 3-fold cross-validation on the training
    accounts. p_bot is therefore a ranking, not a frequency. Accounts predicted as
    bots despite a human-looking name are the ones the name rule misses."""
    # Stored, since each of the thirteen fits below would read the whole history again.
    feats = kept(account_features(history).na.fill(0.0, ACCOUNT_FEATURES), "account-features")
    feats = feats.withColumn("is_test", F.pmod(F.xxhash64("contributor", F.lit(seed)), F.lit(1000))
                             < F.lit(int(test_share * 1000)))
    train = feats.where(~F.col("is_test"))
    sums = train.agg(F.count(F.lit(1)), F.sum("label")).first()
    bots = min(max(sums[1] or 0.0, 1.0), max(sums[0] - 1.0, 1.0))
    train = train.withColumn("weight", F.when(F.col("label") == 1, sums[0] / (2 * bots))
                             .otherwise(sums[0] / (2 * max(sums[0] - bots, 1.0))))
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=ACCOUNT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        lr,
    ])
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.001, 0.01, 0.1, 1.0]).build()
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderPR")
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=3, seed=seed, parallelism=4)
    model = cv.fit(train).bestModel
    scored = model.transform(feats)
    return scored.select("contributor", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("p_bot"),
                         F.col("prediction").cast("int").alias("predicted"), "is_test")


def _dense_ids(df: DataFrame, col: str, id_col: str) -> DataFrame:
    """(col, id_col): consecutive int ids, from 0, for the distinct values of
    col in value order. Numbered by range partitioning plus per-partition
    offsets (global_row_number), never by collecting the values to the
    driver or into one task."""
    distinct = df.select(col).distinct()
    return global_row_number(distinct, [F.col(col)], "_pos") \
        .select(col, (F.col("_pos") - F.lit(1)).alias(id_col))


def expert_recommender(history: DataFrame, links: DataFrame, k: int = 3, rank: int = 16,
                       max_thin: int = 2, seed: int = 11) -> DataFrame:
    """(page_id, rank, contributeur, score): likely experts for articles with
    at most max_thin human revisions.

    Contributor and article factors are learnt by implicit-feedback ALS from
    human revision counts per (name, article). An article with no human
    edit has no factors of its own; it takes the mean factors of the
    articles one link away. Candidates for an article are the human editors
    of its one-hop neighbourhood (a join, never all names times all
    articles); each is scored by the dot product of factors and the top k
    are kept per article."""
    arts = article_pages(history)
    revs = revision_leaves(arts).where(is_human("r_username", "r_contributor_id"))
    counts = revs.groupBy(F.col("r_username").alias("name"), F.col("h_id").alias("page_id")) \
        .agg(F.count(F.lit(1)).cast("float").alias("n"))
    users = _dense_ids(counts, "name", "uid")
    items = _dense_ids(arts.select(F.col("h_id").alias("page_id")), "page_id", "iid")
    train = counts.join(users, "name").join(items, "page_id")
    als = ALS(userCol="uid", itemCol="iid", ratingCol="n", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.05, alpha=1.0, seed=seed, coldStartStrategy="drop")
    model = als.fit(train)
    ufac = model.userFactors.join(users, users["uid"] == model.userFactors["id"]) \
        .select("name", F.col("features").alias("uf"))
    ifac = model.itemFactors.join(items, items["iid"] == model.itemFactors["id"]) \
        .select("page_id", F.col("features").alias("itf"))
    n_human = counts.groupBy("page_id").agg(F.sum("n").alias("h"))
    thin = arts.select(F.col("h_id").alias("page_id")).distinct() \
        .join(n_human, "page_id", "left").where(F.coalesce("h", F.lit(0.0)) <= max_thin) \
        .select(F.col("page_id").alias("subject_key"), F.col("page_id").alias("pid"))
    titles = arts.groupBy("h_id").agg(F.min("h_title").alias("ptitle"))
    resolved = thin.join(titles, thin["pid"] == titles["h_id"]).select("subject_key", "pid", "ptitle")
    nb = neighbourhood_pairs(history, links, resolved)
    # article factors: its own, else the mean over its linked neighbours
    own = ifac.select(F.col("page_id").alias("subject_key"), F.col("itf").alias("own"))
    nb_fac = nb.join(ifac, "page_id").select("subject_key", "itf")
    subject_fac = nb_fac.select("subject_key", F.posexplode("itf").alias("d", "v")) \
        .groupBy("subject_key", "d").agg(F.avg("v").alias("v")) \
        .groupBy("subject_key").agg(F.array_sort(F.collect_list(F.struct("d", "v"))).alias("dv")) \
        .join(own, "subject_key", "left") \
        .select("subject_key", F.coalesce("own", F.transform("dv", lambda x: x["v"].cast("float"))).alias("sf"))
    cands = join_in_cells(nb, counts.select("page_id", "name"), ["page_id"], "subject_key", "name") \
        .select("subject_key", "name").distinct()
    scored = cands.join(subject_fac, "subject_key").join(ufac, "name").select(
        "subject_key", "name",
        F.aggregate(F.zip_with("sf", "uf", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
        .alias("score"))
    w = Window.partitionBy("subject_key").orderBy(F.desc("score"), F.asc("name"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select(F.col("subject_key").alias("page_id"), "rank", F.col("name").alias("contributeur"), "score")
