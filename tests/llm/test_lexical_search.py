"""The lexical search against a plain ranking of every document for every item."""

import math
import random
import re
from collections import Counter

from wikisift.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score string, item_id string", "item_id long, text string, rank string"


def _terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _ranked(docs, items, k):
    counts = [(doc_id, _terms(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            size = 25 + 75 * c.total() * n_docs // max(n_terms, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                        * (10**9 * c[term] // (1000 * c[term] + 8 * size)) for term, times in _terms(text).items())
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:k], 1)]
    return sorted(rows, key=str)


def test_search_ranks_as_a_full_scan_does(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeÉ7", k=rng.randint(1, 4))) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(120)]
    texts += [texts[0], texts[0].upper(), "one-two_three", "É É é", None, "", " -- ", "long " * 5000]
    docs = [*enumerate(texts), (3, texts[3]), (None, texts[0])]
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(12)] + [(0, texts[0]), (0, texts[0]), (20, None), (21, "?"), (None, "É long three")]
    found = lexical_search.best_documents(spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS).repartition(5),
                                          spark.createDataFrame([(*i, "z") for i in items], ITEMS), k=4, block_terms=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == _ranked(docs, items, 4)


def test_long_texts_are_counted_in_pieces():
    text = b"Ab c, ab " * 1000
    assert lexical_search.term_counts(text, piece=7) == {b"ab": 2000, b"c": 1000}


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([(1, "a word", "x")], ITEMS)
    assert lexical_search.best_documents(docs, some).count() == 0
    assert lexical_search.best_documents(docs, items).count() == 0
