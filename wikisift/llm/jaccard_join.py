"""Groups of near-duplicate documents: an exact Jaccard join over word shingles.

Two sets of n and m shingles that reach the wanted similarity differ in at most
H shingles, a number that follows from n and m. The universe of shingles is cut
into many more than H segments, as many for all sets of one size band, so two
such sets agree on all but H segments. Listing each set's segments in one order
that is the same for everybody, the first H + 1 of both lists then share a
segment. Only those are indexed, and the order puts the costly ones last:
segments made of shingles that many documents share, and empty ones. Sets that
meet in an index entry are candidates; their whole sets are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wikisift.llm.common import likely_among, mixed, partitions, text_slices, written
from wikisift.llm.shingles import shingle_sets
from wikisift.operators.components import component_labels

_BITS = 51  # of a segment's signature; 12 more number the documents of a slice


def _max_difference(n, m, percent: int):
    """Most shingles in which sets of sizes n and m can differ if
    100 * intersection >= percent * union."""
    return (n + m) * (100 - percent) // (100 + percent)


def _names(sets: list[np.ndarray]) -> np.ndarray:
    return mixed(np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64)).view(np.int64)


def _text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")


def _sketch(tokens: np.ndarray) -> bytes:
    """A bit for every remainder of shingles, flipped by each of them; the number
    of bits is the power of two above the set's size, 64 at least."""
    bits = max(64, 1 << len(tokens).bit_length())
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _sketch_difference(a: np.ndarray, b: np.ndarray) -> int:
    """Bits in which two sketches differ: never more than the shingles in which
    their sets do. The longer one is folded to the length of the other."""
    size = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, size), 0) for x in (a, b))
    return int(np.bitwise_count(a ^ b).sum(dtype=np.int64))


def shingle_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_id, sketch): equal shingle sets have equal set_id."""
    def count(batches):
        for ids, data, starts, rows in text_slices(batches):
            sets = shingle_sets(data, starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), rows.column(2), pa.array([len(s) for s in sets], pa.int64()), pa.array(_names(sets)),
                 pa.array([_sketch(s) for s in sets], pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "set_id", "sketch"])
    return _text(docs).withColumn("text_hash", F.xxhash64("text")) \
        .mapInArrow(count, "doc_id long, text_hash long, n_shingles long, set_id long, sketch binary")


def common_shingles(docs: DataFrame, n_docs: int, share: float) -> np.ndarray:
    """Hashes of the shingles that at least about this share of all documents
    hold. Counts are summed over slices of neighbouring documents, leaving out
    those seen once or twice in a slice. At most (mean set size / share)
    shingles can be that common, which bounds the array whatever the input."""
    def count(batches):
        for _, data, starts, _ in text_slices(batches):
            sets = shingle_sets(data, starts)
            shingles, n = np.unique(np.concatenate(sets), return_counts=True)
            kept = n >= 3
            yield pa.RecordBatch.from_arrays([pa.array(shingles[kept].view(np.int64)), pa.array(n[kept])],
                                             ["shingle", "n"])
    rows = _text(docs).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= max(8, share * n_docs)).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def _signatures(sets: list[np.ndarray], common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For one slice: the numbers of the sets and their indexed segments.

    A set belongs to the band of sizes 2**b to 2**(b+1) - 1, and also to the
    band below if a similar set can be that small; the smaller set of a pair
    decides in which band they meet."""
    sizes = np.array([len(s) for s in sets], np.int64)
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    value = mixed(tokens)
    usual = np.zeros(len(tokens), bool)
    if len(common):
        usual = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens
    own = np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1
    found = []
    for below in (0, 1):
        band = own - below
        top = (2 << np.maximum(band, 0)) - 1  # the band's largest size
        partner = np.where(below, top, sizes * 100 // percent)
        need = _max_difference(sizes, partner, percent) + 1
        need[(sizes == 0) | (below > 0) & ((band < 0) | (sizes * percent > 100 * top))] = 0
        segments = 2 * _max_difference(top, top * 100 // percent, percent) + 10
        used = need[owner] > 0
        who = owner[used]
        if not len(who):
            continue
        # tokens are sorted, so those of one segment stand together
        segment = ((tokens[used] >> np.uint64(33)) * segments[who].astype(np.uint64)) >> np.uint64(31)
        first = np.flatnonzero(np.diff(who, prepend=-1) | np.diff(segment.view(np.int64), prepend=-1))
        place = (band[who[first]].astype(np.uint64) << np.uint64(40)) + segment[first] + np.uint64(1)
        signature = mixed(np.add.reduceat(value[used], first) + mixed(place)) >> np.uint64(64 - _BITS)
        costly = np.logical_and.reduceat(usual[used], first)
        order = np.sort((who[first].astype(np.uint64) << np.uint64(_BITS + 1))
                        | (costly.astype(np.uint64) << np.uint64(_BITS)) | signature)
        who = (order >> np.uint64(_BITS + 1)).astype(np.int64)
        nth = np.arange(len(who)) - np.searchsorted(who, np.arange(len(sets)))[who]
        kept = nth < need[who]
        found.append((who[kept], order[kept] & np.uint64((1 << _BITS) - 1)))
        have = np.bincount(who, minlength=len(sets))
        for i in np.flatnonzero(have < need):  # few segments hold all its shingles: index empty ones too
            full = np.unique(((sets[i] >> np.uint64(33)) * np.uint64(segments[i])) >> np.uint64(31))
            empty = np.setdiff1d(np.arange(segments[i], dtype=np.uint64), full)
            empty = np.sort(mixed((np.uint64(band[i]) << np.uint64(40)) + empty + np.uint64(1)))[:need[i] - have[i]]
            found.append((np.full(len(empty), i), empty >> np.uint64(64 - _BITS)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def shared_segments(docs: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """(group_id, members): the distinct lists of two or more different shingle
    sets that meet in an index entry, members in ascending order.

    Entries travel packed, one row per bucket and batch of documents; there are
    a fixed number of buckets for each shuffle partition of the session."""
    spark = docs.sparkSession
    buckets = 4 * partitions(spark)
    common = spark.sparkContext.broadcast(common)

    def pack(sets, signatures):
        bucket = (signatures % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((sets, bucket))
        bucket, sets = bucket[order], sets[order]
        entries = (signatures[order] // np.uint64(buckets)).astype(np.uint32)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = np.append(cuts[1:], len(bucket))
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[cuts]), pa.array([entries[i:j].tobytes() for i, j in zip(cuts, ends)], pa.binary()),
             pa.array([sets[i:j].tobytes() for i, j in zip(cuts, ends)], pa.binary())],
            ["bucket", "entries", "sets"])

    def index(batches):
        held, n = [], 0
        for _, data, starts, _ in text_slices(batches):
            sets = shingle_sets(data, starts)
            names = _names(sets)
            _, one = np.unique(names, return_index=True)  # equal sets here need one entry
            who, signatures = _signatures([sets[i] for i in one], common.value, percent)
            held.append((names[one][who], signatures))
            n += len(who)
            if n > 1_000_000:
                yield pack(*map(np.concatenate, zip(*held)))
                held, n = [], 0
        if n:
            yield pack(*map(np.concatenate, zip(*held)))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        entries = np.frombuffer(b"".join(rows["entries"]), np.uint32)
        sets = np.frombuffer(b"".join(rows["sets"]), np.int64)
        order = np.lexsort((sets, entries))
        entries, sets = entries[order], sets[order]
        new = np.diff(entries.astype(np.int64), prepend=-1) != 0
        kept = new | (np.diff(sets, prepend=0) != 0)
        sets, new = sets[kept], np.flatnonzero(new[kept])
        sizes = np.diff(np.append(new, len(sets)))
        names = mixed(np.add.reduceat(mixed(sets.view(np.uint64)), new)).view(np.int64)
        several = np.flatnonzero(sizes > 1)
        several = several[np.unique(names[several], return_index=True)[1]]
        return pd.DataFrame({"group_id": names[several],
                             "members": pd.Series([sets[new[i]:new[i] + sizes[i]] for i in several], dtype=object)})

    return _text(docs).mapInArrow(index, "bucket long, entries binary, sets binary") \
        .groupBy("bucket").applyInPandas(meet, "group_id long, members array<long>") \
        .dropDuplicates(["group_id"])


def set_texts(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(set_id, text) for each row (set_id, doc_id, text_hash) of sets: the text of
    that document. Of the others, few are moved."""
    return likely_among(_text(docs), sets, "doc_id").withColumn("text_hash", F.xxhash64("text")) \
        .dropDuplicates(["doc_id", "text_hash"]).join(sets, ["doc_id", "text_hash"]).select("set_id", "text")


def similar_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The rows (a, b) of pairs whose whole shingle sets are similar enough.
    sets: (set_id, doc_id, text_hash, n_shingles, sketch). Sizes, then sketches
    rule out nearly all others before any text moves."""
    size, sketch = sets.select("set_id", "n_shingles"), sets.select("set_id", "sketch")
    pairs = pairs.distinct().join(size.toDF("a", "n_a"), "a").join(size.toDF("b", "n_b"), "b") \
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) \
        .join(sketch.toDF("a", "s_a"), "a").join(sketch.toDF("b", "s_b"), "b")

    def near(batches):
        for batch in batches:
            n, m = batch["n_a"].to_numpy(), batch["n_b"].to_numpy()
            apart = [_sketch_difference(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8))
                     for a, b in zip(batch["s_a"].to_pylist(), batch["s_b"].to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(np.array(apart, np.int64) <= _max_difference(n, m, percent)))

    def compare(batches):
        for batch in batches:
            sides = []
            for column in (2, 3):
                rows = pa.RecordBatch.from_arrays([batch.column(0), batch.column(column)], ["id", "text"])
                sides.append(s for _, data, starts, _ in text_slices([rows]) for s in shingle_sets(data, starts))
            alike = []
            for a, b in zip(*sides):
                both = len(a) + len(b) - len(np.union1d(a, b))
                alike.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    pairs = written(pairs.select("a", "b", "n_a", "n_b", "s_a", "s_b").mapInArrow(near, "a long, b long"), "near-pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    asked = written(sets.select("set_id", "doc_id", "text_hash").join(asked, "set_id"), "compared-sets")
    texts = written(set_texts(docs, asked), "compared-texts")
    return pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b") \
        .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _across_labels(percent: int):
    """For members of an entry, the others that are not yet in one component with
    them and that sizes and sketches do not rule out. Each pair stands once, at
    the member of the smaller component."""
    def pairs(batches):
        for rows in batches:
            found = []
            for label, member, n, sketch in zip(rows["label"], rows["member"], rows["n"], rows["sketch"]):
                _, where, many = np.unique(label, return_inverse=True, return_counts=True)
                order = np.lexsort((label, many[where]))
                label, member, n = label[order], member[order], n[order]
                size = min(map(len, sketch))
                bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketch[i], np.uint64).reshape(-1, size // 8), 0)
                                 for i in order])
                ends = np.append(np.flatnonzero(np.diff(label)) + 1, len(label))
                for i, end in enumerate(np.repeat(ends, np.diff(ends, prepend=0))):
                    most = _max_difference(n[i], n[end:], percent)
                    near = np.abs(n[end:] - n[i]) <= most
                    near &= np.bitwise_count(bits[end:] ^ bits[i]).sum(1, dtype=np.int64) <= most
                    if near.any():
                        found.append((member[i], member[end:][near]))
            yield pd.DataFrame({"member": pd.Series([f[0] for f in found], dtype="int64"),
                                "others": pd.Series([f[1] for f in found], dtype=object)})
    return pairs


def near_duplicate_groups(docs: DataFrame, percent: int = 80, common_share: float = 0.002) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document with a doc_id.

    Documents are linked when 100 * intersection >= percent * union of their
    sets of five-word shingles; component_id is the smallest doc_id that links
    reach. Null and wordless texts have no shingles and are linked with nothing.

    Sets that share an index entry are first compared with three of them only,
    which joins nearly all of a large group of copies. Members of an entry that
    are still in different components are then compared pairwise, so no link
    between components is lost."""
    sets = written(shingle_counts(docs), "shingle-counts")
    common = common_shingles(docs, sets.count(), common_share)
    each = written(sets.where("n_shingles > 0").groupBy("set_id")
                   .agg(F.min(F.struct("doc_id", "text_hash")).alias("least"), F.first("n_shingles").alias("n_shingles"),
                        F.first("sketch").alias("sketch")).select("set_id", "least.*", "n_shingles", "sketch"), "shingle-sets")
    groups = written(shared_segments(docs, common, percent), "shared-segments")
    size = F.size("members")
    centres = F.array_distinct(F.array(F.lit(1), F.floor((size + 1) / 2).cast("int"), size))
    stars = groups.select("members", F.explode(F.transform(centres, lambda i: F.element_at("members", i))).alias("centre")) \
        .select("centre", F.explode("members").alias("member")).where("centre <> member") \
        .select(F.least("centre", "member").alias("a"), F.greatest("centre", "member").alias("b")).distinct()
    links = written(similar_pairs(stars, each, docs, percent), "links")
    labels = component_labels(links)

    members = groups.where(F.size("members") > 2).select("group_id", F.explode("members").alias("member"))
    members = members.join(labels, members["member"] == labels["id"], "left") \
        .select("group_id", "member", F.coalesce("component", "member").alias("label"))
    open_groups = members.groupBy("group_id").agg(F.min("label").alias("low"), F.max("label").alias("high")) \
        .where("low < high").select("group_id")
    rest = members.join(open_groups, "group_id").join(each, members["member"] == each["set_id"]) \
        .groupBy("group_id").agg(*(F.collect_list(c).alias(name) for name, c in
                                   (("label", "label"), ("member", "member"), ("n", "n_shingles"), ("sketch", "sketch")))) \
        .mapInPandas(_across_labels(percent), "member long, others array<long>") \
        .groupBy("member").agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others")) \
        .select("member", F.explode("others").alias("other")) \
        .select(F.least("member", "other").alias("a"), F.greatest("member", "other").alias("b"))
    labels = component_labels(links.unionByName(similar_pairs(rest, each, docs, percent)))

    named = each.join(labels, each["set_id"] == labels["id"], "left") \
        .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(lowest, "component").select("set_id", "component_id")
    full, empty = sets.where("n_shingles > 0"), sets.where("n_shingles = 0")
    return full.join(named, "set_id").select("doc_id", "n_shingles", "component_id") \
        .unionByName(empty.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
