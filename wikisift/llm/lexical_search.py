"""Rank all documents for each of a set of search texts by the words they share.

The search runs the other way round: the items searched for are indexed, not the
documents. Every task holds the inverted index of a bounded block of items, streams
its documents' term counts through it and keeps the best few documents of each
item. So a corpus is read once to count terms and once to rank, and all that is
shuffled are each task's few best documents per item."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window, functions as F

from wikisift.llm.common import written

_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which comes last among ties
_N_DOCS, _N_TERMS = -1, -2  # the corpus totals among the document frequencies
RESULT = "item_id long, rank int, doc_id long, score long"


def term_counts(text: bytes | None, piece: int = 1 << 20) -> Counter:
    """How often each term stands in a text: runs of letters, digits and non-ASCII
    characters, of which only A-Z are lower-cased. Long texts are split piecewise."""
    folded, counts, at = (text or b"").translate(_FOLD), Counter(), 0
    while at < len(folded):
        to = folded.find(b" ", at + piece)
        to = len(folded) if to < 0 else to
        counts.update(folded[at:to].split())
        at = to
    return counts


def _item_blocks(items: DataFrame, max_terms: int) -> Iterator[list[tuple[int | None, Counter]]]:
    """The items with their term counts, in blocks of about max_terms terms."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).toLocalIterator():
        counts = term_counts(row[1])
        if counts:
            block.append((row[0], counts))
            size += len(counts)
        if size >= max_terms:
            yield block
            block, size = [], 0
    if block:
        yield block


class _Index:
    """For each term, the items that hold it and what one unit of impact adds to
    their scores."""

    def __init__(self, block: list[tuple[int | None, Counter]], numbers: dict[bytes, int], weights: list[int]):
        self.numbers, self.n_items = numbers, len(block)
        postings = np.array(sorted((numbers[term], item, weights[numbers[term]] * repeats)
                                   for item, (_, counts) in enumerate(block) for term, repeats in counts.items()), np.int64)
        self.items, self.weights = postings[:, 1], postings[:, 2]
        self.starts = np.searchsorted(postings[:, 0], np.arange(len(numbers) + 1))

    def scores(self, n_docs: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """The score of each of n_docs documents (rows) for each item (columns)."""
        lengths = self.starts[term + 1] - self.starts[term]
        of = np.repeat(np.arange(len(term)), lengths)
        posting = np.arange(len(of)) + np.repeat(self.starts[term] - np.cumsum(lengths) + lengths, lengths)
        scores = np.zeros(n_docs * self.n_items, np.int64)
        np.add.at(scores, doc[of] * self.n_items + self.items[posting], impact[of] * self.weights[posting])
        return scores.reshape(n_docs, self.n_items)


class _Best:
    """The k highest-scoring documents of each item so far."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.item = self.score = self.doc = np.zeros(0, np.int64)
        self.least = np.ones(n_items, np.int64)  # a lower score can't be among an item's best

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        item, score = np.concatenate([self.item, item]), np.concatenate([self.score, scores[row, item]])
        doc = np.concatenate([self.doc, ids[row]])
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.least[item[place == self.k - 1]] = score[place == self.k - 1]
        self.item, self.score, self.doc = (a[place < self.k] for a in (item, score, doc))


def _document_frequencies(texts: DataFrame, numbers: dict[bytes, int]) -> dict[int, int]:
    """In how many documents each numbered term stands, with the corpus totals."""
    known = texts.sparkSession.sparkContext.broadcast(numbers)

    def count(batches):
        found = Counter()
        for batch in batches:
            for text in batch.column(1).to_pylist():
                counts = term_counts(text)
                found.update(known.value[term] for term in counts.keys() & known.value.keys())
                found[_N_DOCS] += bool(counts)
                found[_N_TERMS] += counts.total()
        yield pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.int64()), "n": pa.array(found.values(), pa.int64())})

    return dict(texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())


def _best_documents(texts: DataFrame, block: list[tuple[int | None, Counter]], k: int, max_cells: int = 1 << 21) -> DataFrame:
    """The best documents of each item of one block."""
    spark = texts.sparkSession
    numbers = {term: i for i, term in enumerate(dict.fromkeys(term for _, counts in block for term in counts))}
    frequencies = _document_frequencies(texts, numbers)
    n_docs, n_terms = frequencies.get(_N_DOCS, 0), frequencies.get(_N_TERMS, 0)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequencies.get(i, 0) + 1))) for i in range(len(numbers))]
    index = spark.sparkContext.broadcast(_Index(block, numbers, weights))

    def rank(batches):
        own, step = index.value, max(1, max_cells // len(block))
        best = _Best(own.n_items, k)
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for at in range(0, len(ids), step):
                found = []
                part = batch.column(1).slice(at, step).to_pylist()
                for doc, text in enumerate(part):
                    counts = term_counts(text)
                    length = 100 - 75 + 75 * counts.total() * n_docs // max(n_terms, 1)
                    found += [(doc, own.numbers[term], counts[term], length) for term in counts.keys() & own.numbers.keys()]
                if found:
                    doc, term, times, length = np.array(found, np.int64).T
                    impact = 1_000_000_000 * times // (1000 * times + 8 * length)
                    best.add(own.scores(len(part), doc, term, impact), ids[at:at + step])
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc, mask=best.doc == _NO_ID),
                                          pa.array(best.score)], ["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = texts.mapInArrow(rank, "item long, doc_id long, score long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([Row(item=i, item_id=item_id) for i, (item_id, _) in enumerate(block)], "item long, item_id long")
    return written(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "lexical-search")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 1 << 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents that score highest for the text
    of each item, the best first and equal scores by doc_id.

    docs has doc_id and text, items has item_id and text; further columns of any name
    are ignored. The score is a BM25 in whole numbers: rare terms weigh more, repeats
    count ever less, and long documents need more of them. Documents that share no
    term with an item are not listed for it. Null and empty texts have no terms. Every
    row counts by itself: repeated documents are listed side by side, repeated items
    get one list each, and a null doc_id comes last among equal scores.

    The documents are read twice for each block of about block_terms distinct terms
    of items, which is all that a task or the driver ever holds of the items."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    result = spark.createDataFrame([], RESULT)
    for block in _item_blocks(items, block_terms):
        result = result.unionByName(_best_documents(texts, block, k))
    return result
