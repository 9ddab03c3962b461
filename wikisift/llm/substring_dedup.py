"""Remove passages that an earlier document, or an earlier place, already holds.

A byte goes if a string of `length` bytes covers it that also starts earlier.
Sorting the suffixes of all texts would find those strings, but only suffixes
that can matter are sorted. In every string of that length the gram with the
lowest hash is its anchor; equal strings have equal anchors, so

1. anchors whose gram occurs once in the corpus are dropped by counting hashes;
2. the text around each other anchor goes to a range of leading bytes, between
   splitters drawn from a sample; equal suffixes never fall into two ranges;
3. each range sorts the text after its anchors, and the text before them
   backwards, by multikey quicksort. Common prefixes of neighbours then tell
   which of the strings around the anchors are equal, and all but the earliest
   are removed.

Before step 2 each task compares its own anchors in the same way and sends only
the earliest of equal strings, so a passage that every third document holds
travels once for each slice of documents."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wikisift.llm.common import mixed, partitions, text_slices

GRAM = 32
_CODE = mixed(np.arange(1, 257, dtype=np.uint64))
_LOW = np.uint64(0xFFFFFFFF)


def anchors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(place, first, last, hash) of each anchor in some texts: where its gram
    stands, the first and last start of the strings it stands for."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    grams, size = _CODE[data], 1
    while size < GRAM:
        grams = grams[:-size] * np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64)) + grams[size:]
        size *= 2
    grams = mixed(grams)
    lowest = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    inside = np.zeros(len(data) + 1, np.int64)  # does a string that starts here end in the same text?
    ends = starts[1:] - length + 1
    kept = ends > starts[:-1]
    inside[starts[:-1][kept]] += 1
    inside[ends[kept]] -= 1
    start = np.flatnonzero(np.cumsum(inside))
    place = (lowest[start] & _LOW).astype(np.int64)
    new = np.flatnonzero(np.diff(place, prepend=-1))
    last = start[np.append(new[1:], len(start)) - 1] if len(new) else new
    return place[new], start[new], last, grams[place[new]]


def multikey_sort(texts: np.ndarray) -> np.ndarray:
    """The order of equally long rows of bytes: rows are ordered by eight bytes,
    and only runs of rows that are still equal by the next eight."""
    n, size = texts.shape
    padded = np.zeros((n, -(-size // 8) * 8), np.uint8)
    padded[:, :size] = texts
    words = padded.view(">u8").astype(np.uint64)
    order = np.argsort(words[:, 0], kind="stable")
    run = np.concatenate([[0], np.cumsum(np.diff(words[order, 0]) != 0)]) if n else order
    for depth in range(1, words.shape[1]):
        tied = np.flatnonzero((np.diff(run, prepend=-1) == 0) | (np.diff(run, append=-1) == 0))
        if not len(tied):
            break
        word = words[order[tied], depth]
        by = np.lexsort((word, run[tied]))
        order[tied] = order[tied][by]
        new = np.zeros(n, np.int64)
        new[1:] = run[1:] != run[:-1]
        new[tied[1:]] |= (np.diff(word[by]) != 0) & (np.diff(tied) == 1)
        run = np.cumsum(new)
    return order


def _common(texts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the one before it in order."""
    other = texts[order[1:]] != texts[order[:-1]]
    return np.append(0, np.where(other.any(1), other.argmax(1), texts.shape[1]))


def later_strings(around: np.ndarray, low: np.ndarray, high: np.ndarray, rank: np.ndarray, length: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the strings that start low to high bytes before each anchor: the least
    and greatest such distance whose string also starts earlier (-1: none), and
    whether any string does not. rank orders the anchors' places in the corpus;
    around holds length - GRAM bytes before each anchor and length from it on."""
    n, reach = len(around), length - GRAM
    least, most, first = np.full(n, -1), np.full(n, -1), np.zeros(n, bool)
    after, before = around[:, reach:], around[:, :reach][:, ::-1]
    sorted_after, sorted_before = multikey_sort(after), multikey_sort(before)
    common_after, common_before = _common(after, sorted_after), _common(before, sorted_before)
    left, right = np.empty(n, np.int64), np.empty(n, np.int64)
    for distance in range(reach + 1):
        own = np.flatnonzero((low <= distance) & (distance <= high))
        if not len(own):
            continue
        right[sorted_after] = np.cumsum(common_after < length - distance)
        left[sorted_before] = np.cumsum(common_before < distance)
        order = own[np.lexsort((rank[own], left[own], right[own]))]
        new = (np.diff(right[order], prepend=-1) != 0) | (np.diff(left[order], prepend=-1) != 0)
        earliest = rank[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        late = rank[order] > earliest
        again = order[late]
        least[again] = np.where(least[again] < 0, distance, least[again])
        most[again] = distance
        first[order[~late]] = True
    return least, most, first


def _packed(key: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each value of key, holding its part of every column."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.flatnonzero(np.diff(key, prepend=key[0] - 1)) if len(key) else key
    ends = np.append(new[1:], len(key))
    parts = {name: [c[i:j].tobytes() for i, j in zip(new, ends)] for name, c in
             ((name, c[order]) for name, c in columns.items())}
    return pa.RecordBatch.from_arrays([pa.array(key[new], pa.int64()), *(pa.array(p, pa.binary()) for p in parts.values())],
                                      ["part", *parts])


def _unpacked(rows: pd.DataFrame, **types) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[name]), kind) for name, kind in types.items()]


def _heads(data: np.ndarray, place: np.ndarray) -> np.ndarray:
    return data[place[:, None] + np.arange(8)].view(">u8")[:, 0].astype(np.uint64)


def repeated_spans(docs: DataFrame, length: int = 100, sample: int = 5000) -> DataFrame:
    """(doc_id, spans): for each document with bytes to remove, an array of
    (begin, end) byte positions, which may touch or overlap.

    docs: (doc_id, data, base), where base is the position of the first byte: texts
    that share a doc_id are parts of one document, far from each other. About
    `sample` documents give the splitters."""
    spark = docs.sparkSession
    parts, reach = 4 * partitions(spark), length - GRAM

    def grams(batches):
        for ids, data, starts, rows in text_slices(batches):
            place, _, _, hashes = anchors(data, starts, length)
            doc = np.searchsorted(starts, place, "right") - 1
            base = rows["base"].to_numpy()
            yield _packed((hashes % np.uint64(parts)).astype(np.int64), {
                "grams": (hashes // np.uint64(parts)).astype(np.uint32), "docs": ids[doc].astype(np.int64),
                "places": (place - starts[doc] + base[doc]).astype(np.int64)})

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        gram, doc, place = _unpacked(rows, grams=np.uint32, docs=np.int64, places=np.int64)
        order = np.argsort(gram, kind="stable")
        same = gram[order][1:] == gram[order][:-1]
        kept = order[np.append(same, False) | np.append(False, same)]
        found = _packed(doc[kept], {"places": place[kept]})
        return pd.DataFrame({"doc_id": found["part"].to_numpy(), "places": found["places"].to_pylist()})

    def heads(batches):
        for _, data, starts, _ in text_slices(batches):
            place = anchors(data, starts, length)[0]
            yield pa.RecordBatch.from_arrays([pa.array(_heads(data, place[::16]).view(np.int64))], ["head"])

    sampled = docs.sample(min(1.0, sample / max(1, docs.count())), seed=7).mapInArrow(heads, "head long").toPandas()
    sampled = np.sort(sampled["head"].to_numpy(np.int64).view(np.uint64))
    splitters = np.unique(sampled[np.arange(1, parts) * len(sampled) // parts]) if len(sampled) else sampled

    def surroundings(batches):
        for ids, data, starts, rows in text_slices(batches):
            base, known = rows["base"].to_numpy(), []
            for places, own, start, end in zip(rows["places"].to_pylist(), base, starts, starts[1:]):
                if places:
                    places = np.frombuffer(b"".join(places), np.int64) - own
                    known.append(places[(places >= 0) & (places < end - start)] + start)
            place, first, last, _ = anchors(data, starts, length)
            if not known or not len(place):
                continue
            kept = np.isin(place, np.concatenate(known))
            place, first, last = place[kept], first[kept], last[kept]
            at = place[:, None] + np.arange(-reach, length)
            inside = (at >= first[:, None]) & (at < last[:, None] + length)
            around = np.where(inside, data[np.where(inside, at, 0)], 0).astype(np.uint8)
            doc = np.searchsorted(starts, place, "right") - 1
            low, high, inner = place - last, place - first, place - starts[doc] + base[doc]
            rank = np.lexsort((inner, ids[doc]))
            rank[rank] = np.cumsum(np.append(0, (np.diff(ids[doc][rank]) != 0) | (np.diff(inner[rank]) != 0)))
            least, most, new = later_strings(around, low, high, rank, length)
            spread = np.searchsorted(splitters, _heads(data, place), "right")
            for part, kept, a, b, text in ((spread, new, low, high, around),
                                           (-1 - doc % parts, most >= 0, least, most, around[:, :0])):
                yield _packed(part[kept], {
                    "docs": ids[doc[kept]].astype(np.int64), "places": inner[kept].astype(np.int64),
                    "low": a[kept].astype(np.uint8), "high": b[kept].astype(np.uint8), "around": text[kept]})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        doc, place, low, high, around = _unpacked(
            rows, docs=np.int64, places=np.int64, low=np.uint8, high=np.uint8, around=np.uint8)
        if rows["part"].iloc[0] >= 0:
            order = np.lexsort((place, doc))
            rank = np.empty(len(doc), np.int64)
            rank[order] = np.cumsum(np.append(0, (np.diff(doc[order]) != 0) | (np.diff(place[order]) != 0)))
            low, high, _ = later_strings(around.reshape(len(doc), -1), low, high, rank, length)
            late = high >= 0
            doc, place, low, high = doc[late], place[late], low[late], high[late]
        return pd.DataFrame({"doc_id": doc, "begin": place - high, "end": place - low + length})

    places = docs.mapInArrow(grams, "part long, grams binary, docs binary, places binary") \
        .groupBy("part").applyInPandas(repeated, "doc_id long, places binary") \
        .groupBy("doc_id").agg(F.collect_list("places").alias("places"))
    return docs.join(places, "doc_id", "left").select("doc_id", "data", "places", "base") \
        .mapInArrow(surroundings, "part long, docs binary, places binary, low binary, high binary, around binary") \
        .groupBy("part").applyInPandas(compare, "doc_id long, begin long, end long") \
        .groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every
    document with a doc_id: its text as UTF-8 bytes without those that a string
    of `length` bytes covers which also starts earlier, in a document of smaller
    doc_id or further ahead in the same one. Null texts are empty; texts shorter
    than `length` stay. Different texts that share a doc_id count as parts of one
    document, in the order of their hashes; rows that repeat both count as one."""
    docs = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    unique = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()
    apart = F.lit(0) if unique else F.shiftleft(F.xxhash64("data").bitwiseAND(F.lit((1 << 30) - 1)), 32)
    docs = docs.withColumn("base", apart.cast("long"))

    def cut(batches):
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        for batch in batches:
            rows = []
            for doc_id, data, spans, base in zip(*(batch.column(i) for i in range(4))):
                data, base, kept, at, runs, removed_to = data.as_py(), base.as_py(), [], 0, 0, -1
                own = ((s["begin"] - base, s["end"] - base) for s in spans.as_py() or ())
                for begin, end in sorted(s for s in own if 0 <= s[0] < len(data)):
                    if begin > removed_to:
                        runs += 1
                    if begin > at:
                        kept.append(data[at:begin])
                    at = removed_to = max(at, end)
                kept = b"".join([*kept, data[at:]])
                rows.append((doc_id.as_py(), len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else
                                             [pa.array([], t) for t in [pa.int64()] * 4 + [pa.string(), pa.binary()]], names)

    return docs.join(repeated_spans(docs, length), "doc_id", "left").select("doc_id", "data", "spans", "base") \
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
