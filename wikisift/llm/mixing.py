"""Mix sources to target weights by systematic sampling.

Within a source every document is expected as often as the source's target
exceeds its size. Laid end to end, these expectations form a line; starting at
one random offset, a document is taken once for each whole number its stretch
crosses. Documents lie in order of their length, so that short and long ones
are taken alike and the words taken come near the target. Only DataFrame
functions are used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from wikisift.llm.common import written


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, n_docs, target): the words wanted of each source.

    Sources by name, null last, take the weights in turn and share the size of
    all by weight. No target exceeds `most` times its source's size; what is
    above goes to the others by weight. Sources ordered by limit / weight reach
    their limits one after another, so prefix sums over the table of sources
    (one row each) give the common level at which the rest stops."""
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    limits = per_source.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return limits.withColumn("level", level).select(
        "source", "source_size", "n_docs",
        F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target"))


def mixture(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 42,
            offsets: int = 16, rows_per_block: int = 500_000) -> DataFrame:
    """(doc_id, size, source, source_size, target, copies, taken) for every row:
    copies says how often the mix takes the document, taken how many words.

    Null and empty texts have size 0. A document is numbered within its source
    by blocks of similar length (and, in large inputs, of equal hashed id), each
    block within one task, so that a source may hold any share of all rows. Of
    several random offsets each source uses the one that brings its words nearest
    to the target. The same input and seed give the same mix."""
    sizes = written(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    targets = source_targets(sizes, weights, most)
    parts = 1 + sizes.count() // rows_per_block
    band = F.floor(F.log2(F.col("size") + 1.0) * 4).cast("int")
    blocks = sizes.withColumns({"band": band, "part": F.pmod(F.xxhash64("doc_id"), F.lit(parts))})
    block = ["source", "band", "part"]
    earlier = Window.partitionBy("source").orderBy("band", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy(*block).agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    starts = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    within = F.row_number().over(Window.partitionBy(*block).orderBy("size", "doc_id"))
    numbered = blocks.withColumn("nth", within).alias("d").join(
        starts.alias("s"), F.expr(" AND ".join(f"d.{c} <=> s.{c}" for c in block)))
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    numbered = written(numbered.select("doc_id", "size", "d.source", "source_size", "target", each.alias("each"),
                                       (F.col("start") + F.col("nth")).alias("nth")), "numbered-documents")

    def copies(offset: Column) -> Column:
        return F.floor(F.col("nth") * F.col("each") + offset) - F.floor((F.col("nth") - 1) * F.col("each") + offset)

    tried = [F.pmod(F.xxhash64(F.lit(seed + k), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30)) for k in range(offsets)]
    missed = numbered.groupBy("source").agg(*(
        F.abs(F.sum(copies(offset) * F.col("size")) - F.first("target")).alias(f"missed{k}") for k, offset in enumerate(tried)))
    nearest = F.least(*(F.struct(F.col(f"missed{k}").alias("missed"), offset.alias("offset")) for k, offset in enumerate(tried)))
    chosen = missed.select(F.col("source").alias("_source"), nearest["offset"].alias("_offset"))
    return numbered.join(chosen, numbered["source"].eqNullSafe(chosen["_source"])) \
        .withColumn("copies", copies(F.col("_offset"))) \
        .select("doc_id", "size", "source", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """docs as the mix takes them: each row as often as its copies say. Rows
    that repeat a doc_id are taken equally often; rows without one, not at all."""
    copies = mixture(docs, weights, most).groupBy(F.col("doc_id").alias("_id")).agg(F.min("copies").alias("_copies")) \
        .where("_copies > 0")
    return docs.join(copies, docs["doc_id"] == copies["_id"]) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns)
