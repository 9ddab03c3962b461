"""Language identification by rank-order profiles of letter n-grams.

Each language has a profile: its most frequent n-grams of one to three letters,
most frequent first. A text's own n-grams are ranked alike, and the language
whose ranks are the least out of place is predicted. Texts are read whole."""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

UNKNOWN = "und"
_NONE = np.uint64(0x1FFFFF)  # stands for no letter; larger than any code point


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three letters and their counts. Letters
    are lower-cased; whatever stands between words counts as one mark."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    points = np.where(_letters()[points], points, 0)
    points = np.concatenate([[0], points, [0]]).astype(np.uint64)
    points = points[(points > 0) | np.append(True, points[:-1] > 0)]
    a, b, c = points[:-2], points[1:-1], points[2:]
    one = (b[b > 0] << np.uint64(42)) | (_NONE << np.uint64(21)) | _NONE
    two = (points[:-1] << np.uint64(42)) | (points[1:] << np.uint64(21)) | _NONE
    three = ((a << np.uint64(42)) | (b << np.uint64(21)) | c)[b > 0]
    return np.unique(np.concatenate([one, two, three]) if len(one) else one, return_counts=True)


def _most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return grams[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(labelled: DataFrame, size: int = 500, texts: int = 2000) -> dict[str, np.ndarray]:
    """The profile of every value of lang, learnt from at most about `texts`
    texts of each (those whose hashed doc_id is lowest)."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    # one row for each language, small enough to go to every task
    totals = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)

    def count(batches):
        for batch in batches:
            held: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.setdefault(lang, []).append(ngram_counts(text.as_py()))
            for lang, found in held.items():
                grams, n = (np.concatenate(x) for x in zip(*found))
                if not len(grams):
                    continue
                order = np.argsort(grams, kind="stable")
                first = np.flatnonzero(np.diff(grams[order].view(np.int64), prepend=-1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(first), pa.string()), pa.array(grams[order][first].view(np.int64)),
                     pa.array(np.add.reduceat(n[order], first))], ["lang", "gram", "n"])

    counts = labelled.join(F.broadcast(totals), "lang").where(chance * F.col("n") < texts).select("lang", "text") \
        .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").toPandas()
    return {lang: own["gram"].to_numpy(np.int64).view(np.uint64) for lang, own in rows.groupby("lang")}


def _predictor(profiles: dict[str, np.ndarray], size: int) -> Callable[[str | None], tuple[str, float]]:
    """A function from a text to its language and score."""
    langs = sorted(profiles)
    known = np.unique(np.concatenate([profiles[x] for x in langs])) if langs else np.zeros(0, np.uint64)
    ranks = np.full((len(known) + 1, len(langs)), 1 << 30, np.int64)  # the last row is for unknown n-grams
    for k, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def best(text: str | None) -> tuple[str, float]:
        grams, counts = ngram_counts(text or "")
        if not len(grams) or not langs:
            return UNKNOWN, 0.0
        top = _most_frequent(grams, counts, size)
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        at[known[at] != top] = len(known)
        apart = np.minimum(np.abs(ranks[at] - np.arange(len(top))[:, None]), size).sum(0)
        k = int(apart.argmin())
        return langs[k], 1 - float(apart[k]) / (size * len(top))

    return best


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = 500) -> DataFrame:
    """docs' doc_id with lang_pred and score for every row.

    score is 1 for ranks that are all in place and 0 if no n-gram is known.
    Null texts and texts without a letter get `und` and 0. Equal distances go to
    the language that sorts first."""
    best = _predictor(profiles, size)

    def predict(batches):
        for batch in batches:
            found = [best(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(predict, "doc_id long, lang_pred string, score double")


def identified(docs: DataFrame, profiles: dict[str, np.ndarray], least: float = 0.25, size: int = 500) -> DataFrame:
    """The rows of docs whose language is recognised with at least this score."""
    best = _predictor(profiles, size)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array([best(text.as_py())[1] >= least for text in batch["text"]], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
