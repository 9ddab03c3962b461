"""Find benchmark items in documents, also when a few characters differ.

Texts are compared as lower-case words, each between single spaces, so that an item is
found as whole words only. An item may
differ in a share of its characters, its error budget of k edits. Cut into
k + 1 pieces, at least one piece of a leaked copy is unchanged, so exact hits
of the pieces (one Aho-Corasick automaton for all) find every candidate, and a
bit-parallel edit distance (Myers) decides on each."""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_GAPS = re.compile(r"[\W_]+")


def plain(text: str) -> str:
    """Lower-case letters and digits; anything between words is one space."""
    return _GAPS.sub(" ", text.lower()).strip()


def edits_within(item: str, text: str, most: int) -> int | None:
    """The fewest edits that turn item into some substring of text, or None if
    that takes more than `most`."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, now = full, 0, len(item)
    best = now
    for c in text:
        same = masks.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(across | up) & full, up & across
        now += bool(more & last) - bool(less & last)
        best = min(best, now)
        more, less = more << 1 & full, less << 1 & full
        vertical = same | down
        up, down = less | ~(vertical | more) & full, more & vertical
    return best if best <= most else None


class _Items:
    """An automaton over the pieces of some items."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(i, f" {text} ", int(len(text) * error_rate)) for i, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, most) in enumerate(self.items):
            cuts = [len(text) * k // (most + 1) for k in range(most + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def found(self, text: str) -> dict[int, int]:
        """The fewest edits for each item that text holds."""
        text, best, tried = f" {plain(text)} ", {}, set()
        for end, (length, where) in self.automaton.iter(text):
            for n, offset in where:
                item_id, item, most = self.items[n]
                start = end + 1 - length - offset
                if best.get(item_id) == 0 or (n, start) in tried:
                    continue
                tried.add((n, start))
                window = text[max(0, start - most):start + len(item) + most]
                edits = 0 if item in window else edits_within(item, window, most)
                if edits is not None:
                    best[item_id] = min(edits, best.get(item_id, edits))
        return best


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05,
                    block_chars: int = 4_000_000) -> DataFrame:
    """(doc_id, item_id, edits) for every document that holds a benchmark item
    with edits in at most error_rate of its characters.

    Every whole text is read once for each block of about block_chars
    characters of items, which is all that a task ever holds of the benchmark.
    Null and empty items match nothing; null texts hold none. Rows that share a
    doc_id or an item_id count as one, with the fewest edits of any of them."""
    spark = docs.sparkSession
    items = benchmark.where(F.length(F.trim("text")) > 0).select(F.col("item_id").cast("long").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    leaks = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        own = spark.sparkContext.broadcast([(r.item_id, text) for r in own if (text := plain(r.text))])

        def scan(batches, own=own):
            known = _Items(own.value, error_rate) if own.value else None
            for batch in batches:
                rows = [(doc_id, item_id, edits) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for item_id, edits in (known.found(text.as_py()) if known else {}).items()]
                columns = zip(*rows) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits"])

        part = texts.mapInArrow(scan, "doc_id long, item_id long, edits long")
        leaks = part if leaks is None else leaks.unionByName(part)
    return leaks.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaked = benchmark_leaks(docs, benchmark, error_rate).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["_leaked"], "left_anti")
