"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wikisift.config import fresh_path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write df below the shared checkpoint folder and read the copy back, so
    that later steps neither recompute it nor depend on any one executor."""
    spark = df.sparkSession
    path = fresh_path(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which users raise with the
    size of their data; buckets are numbered in proportion to it."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def likely_among(df: DataFrame, keys: DataFrame, by: str, bits: int = 1 << 26) -> DataFrame:
    """The rows of df whose column `by` is among those of keys, and perhaps some
    others, without a shuffle of df.

    Every executor gets the keys as a map of hash values, one row for 64 bits, so
    at most bits / 64 rows however many keys there are. No wanted row is ever
    lost; with more keys than bits, most other rows pass too."""
    place = F.pmod(F.xxhash64(by), F.lit(bits))
    bit = F.expr("shiftleft(1L, CAST(_place % 64 AS INT))")
    marks = keys.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")) \
        .agg(F.bit_or(bit).alias("_marks"))
    return df.withColumn("_place", place).join(
        F.broadcast(marks), (F.shiftright("_place", 6) == F.col("_word")) & (F.col("_marks").bitwiseAND(bit) != 0),
        "left_semi").drop("_place")


def text_slices(batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20, max_rows: int = 4096
                ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Cut batches of (long id, string or binary text, ...) into runs of whole
    at most max_rows rows with about max_bytes of text (a longer row is a run of
    its own).

    Yields the ids, the texts' UTF-8 bytes one after another, the n + 1 places
    where they start and end, and the rows themselves. A null text is empty."""
    for batch in batches:
        text = batch.column(1)
        ends = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1, 4 * text.offset).astype(np.int64)
        data = text.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        at = 0
        while at < len(text):
            to = int(np.searchsorted(ends, ends[at] + max_bytes, "right")) - 1
            to = min(max(at + 1, to), at + max_rows, len(text))
            yield ids[at:to], data[ends[at]:ends[to]], ends[at:to + 1] - ends[at], batch.slice(at, to - at)
            at = to


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
