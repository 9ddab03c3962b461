"""Document fingerprints by winnowing, with DataFrame functions only.

A text is cut into tokens (words of up to 12 characters, and the single characters
of longer ones, so that no token depends on what stands before it), every run of GRAM tokens
is hashed, and of every WINDOW neighbouring hashes the lowest is kept, the
rightmost one if several are equal, with its position. Two texts that share a
run of GRAM + WINDOW - 1 tokens therefore share a kept hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from wikisift.llm.common import partitions

GRAM, WINDOW = 3, 8
_TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]{1,12}+(?![^\x20\x09-\x0D])|[^\x20\x09-\x0D]"
_PLACES = 24  # bits of a kept value that hold the position


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use mentions it."""
    return F.transform(F.array(value), use)[0]


def winnowed(text: str | Column) -> Column:
    """The kept hashes of a text in order, each with its position in its low
    bits. Fewer tokens than a gram or hashes than a window count as one. A text
    without tokens has none; null counts as empty."""
    def grams(tokens: Column) -> Column:
        def value(i: Column) -> Column:
            gram = F.xxhash64(*(F.get(tokens, i + k) for k in range(GRAM)))
            place = F.lit((1 << _PLACES) - 1) - i.cast("long").bitwiseAND((1 << _PLACES) - 1)
            return F.shiftleft(gram.bitwiseAND((1 << 63 - _PLACES) - 1), _PLACES).bitwiseOR(place)
        return F.when(F.size(tokens) == 0, F.array().cast("array<long>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.greatest(F.size(tokens) - GRAM, F.lit(0))), value))

    def lowest(values: Column) -> Column:
        return F.when(F.size(values) == 0, values).otherwise(F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(values) - WINDOW + 1, F.lit(1))),
            lambda i: F.array_min(F.slice(values, i, WINDOW)))))

    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return _bound(_bound(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)), grams), lowest)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Shared kept hashes of two fingerprints among all of theirs, 0 to 1; two
    empty fingerprints are alike."""
    a, b = (F.transform(x, lambda v: F.shiftright(v, _PLACES)) for x in (a, b))
    return _bound(F.struct(F.size(F.array_intersect(a, b)).alias("both"), F.size(F.array_union(a, b)).alias("all")),
                  lambda n: F.when(n["all"] == 0, 1.0).otherwise(n["both"] / n["all"]))


def readable(kept: str | Column) -> Column:
    """A fingerprint as text: hash@position, separated by spaces."""
    mask = (1 << _PLACES) - 1
    return F.array_join(F.transform(kept, lambda v: F.concat(
        F.lower(F.hex(F.shiftright(v, _PLACES))), F.lit("@"), (F.lit(mask) - v.bitwiseAND(mask)).cast("string"))), " ")


def with_next(docs: DataFrame, **values: Column) -> DataFrame:
    """docs with the named values of each document and, as next_<name>, those of
    the document with the next lower doc_id; after the lowest comes the highest.
    Rows that share a doc_id follow each other in any order.

    Ids are cut at quantiles into blocks, each ordered within one task; only the
    first document of each block also travels to the block before it."""
    parts = partitions(docs.sparkSession)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(parts)], 10_000)).first()[0] or []
    cuts = F.array(*(F.lit(c).cast("long") for c in sorted(set(cuts))))
    docs = docs.withColumn("_block", F.size(F.filter(cuts, lambda c: c < F.col("doc_id"))))
    value = F.struct(*(v.alias(name) for name, v in values.items()))
    every = Window.orderBy(F.desc("_block"))  # one row for each block
    first = docs.groupBy("_block").agg(F.max("doc_id").alias("_first")).select(
        F.col("_block").alias("_to"),
        F.coalesce(F.lead("_first").over(every), F.first("_first").over(every)).alias("_id"))
    heads = docs.join(F.broadcast(first), F.col("doc_id") == F.col("_id")).groupBy("_to").agg(F.min(value).alias("_head"))
    order = Window.partitionBy("_block").orderBy(F.desc("doc_id"))
    found = docs.withColumn("_own", value).withColumn("_next", F.lead("_own").over(order))
    found = found.join(heads, F.col("_block") == F.col("_to")).withColumn("_next", F.coalesce("_next", "_head"))
    kept = [c for c in docs.columns if c != "_block" and c not in values]
    return found.select(*kept, *(F.col("_own")[n].alias(n) for n in values),
                        *(F.col("_next")[n].alias(f"next_{n}") for n in values))
