"""Split documents into shards of nearly equal bytes by a histogram sort.

Documents are ordered by a hash of their text and, for equal texts, of their id.
The wanted cuts are found by counting the exact bytes below probes over all
partitions: the first round probes evenly spaced keys, each later one only the
gap in which a cut falls, until every cut has a probe near enough. Then the rows
move once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wikisift.llm.common import written

_BITS = 12  # of the key that a round of probes tells apart


def text_bytes(text: str = "text") -> Column:
    """The text's UTF-8 bytes plus 1, so that empty and null texts count too."""
    return (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 1).cast("long")


def _probe(depth: int) -> list[Column]:
    """The key cut to the bits that `depth` rounds tell apart."""
    bits = _BITS * depth
    if bits < 64:
        return [F.shiftright("text_key", 64 - bits), F.lit(0).cast("long")]
    return [F.col("text_key"), F.shiftright("id_key", max(0, 128 - bits))]


def balanced_cuts(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, tuple[int, int]]]:
    """For each of the shards - 1 cuts, the rounds it took and the first probe
    above it. keys: (text_key, id_key, size).

    A cut is settled at the first round that has a probe within `tolerance` of a
    shard's bytes from the ideal place, so equal texts stay together unless they
    outweigh that. The driver receives at most 2**_BITS counts per open cut and
    round."""
    cuts: dict[int, tuple[int, tuple[int, int]]] = {}
    gaps: dict[tuple[int, int] | None, tuple[int, list[int]]] = {None: (0, list(range(1, shards)))}
    total, depth = None, 0
    while gaps:
        depth += 1
        cells = keys.select(*(c.alias(n) for c, n in zip(_probe(depth), "ab")),
                            *(c.alias(n) for c, n in zip(_probe(depth - 1), "cd")) if depth > 1 else (), "size")
        if depth > 1:
            cells = cells.where(F.struct("c", "d").isin([F.struct(*(F.lit(x).cast("long") for x in g)) for g in gaps]))
            groups = ["c", "d", "a", "b"]
        else:
            groups = ["a", "b"]
        rows = cells.groupBy(*groups).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
        if total is None:
            total = sum(r.bytes for r in rows)
        counted: dict = {g: [] for g in gaps}
        for r in rows:
            counted[(r.c, r.d) if depth > 1 else None].append(((r.a, r.b), r.bytes, r.n))
        later: dict = {}
        for gap, (below, wanted) in gaps.items():
            own = sorted(counted[gap])
            for cut in wanted:
                ideal, at = total * cut / shards, below
                for probe, size, n in own:
                    if at + size >= ideal or probe == own[-1][0]:
                        break
                    at += size
                else:  # no rows at all
                    return []
                near = min(ideal - at, at + size - ideal, key=abs)
                if abs(near) <= tolerance * total / shards or n == 1 or _BITS * depth >= 128:
                    upper = abs(at + size - ideal) < abs(ideal - at)
                    cuts[cut] = (depth, (probe[0], probe[1] + 1) if upper and _BITS * depth >= 64
                                 else (probe[0] + 1, 0) if upper else probe)
                else:
                    later.setdefault(probe, (at, []))[1].append(cut)
        gaps = later
    return [cuts[k] for k in sorted(cuts)]


def _shard(cuts: list[tuple[int, tuple[int, int]]]) -> Column:
    """How many cuts lie at or below a row's key."""
    shard = F.lit(0)
    for depth, (a, b) in cuts:
        first, second = _probe(depth)
        shard = shard + ((first > a) | ((first == a) & (second >= b))).cast("int")
    return shard


def sharded(docs: DataFrame, shards: int = 16, tolerance: float = 0.01, rows_per_slice: int = 20_000) -> DataFrame:
    """docs with shard (0 to shards - 1) and slot (0, 1, ... within the shard);
    columns of those names are replaced. Every row is kept, nulls included.

    A shard is written in slices of about rows_per_slice rows, dealt by hashed
    id, and slots count on from slice to slice, so no task holds a whole shard."""
    docs = docs.drop("shard", "slot")
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"),
                        F.xxhash64("doc_id").alias("id_key"), text_bytes().alias("size"))
    keys = written(keyed.drop("row"), "shard-keys")
    shard = _shard(balanced_cuts(keys, shards, tolerance))
    slices = 1 + keys.count() // (rows_per_slice * shards)
    piece = F.pmod("id_key", F.lit(slices))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = keys.groupBy(shard.alias("shard"), piece.alias("slice")).agg(F.count(F.lit(1)).alias("n")) \
        .select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("text_key", "id_key")) - 1
    return keyed.withColumns({"shard": shard, "slice": piece}).withColumn("nth", within).join(starts, ["shard", "slice"]) \
        .select(*(F.col("row")[c].alias(c) for c in docs.columns), "shard", (F.col("start") + F.col("nth")).alias("slot"))
