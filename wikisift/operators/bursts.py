"""Divide each article's life into periods of even editing and mark the bursts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wikisift.operators.revisions import article_pages


def even_periods(days: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first days, days after the last, revisions) of the cheapest periods.

    `days` has the day of every revision. With D days in all, a period of L days and S
    revisions costs ln(D) - S ln(S / L): each period has its price, and pays it back if
    its pace differs from that of its neighbours. A period ends or begins with a day of
    revisions, as any place in between costs more, so only such places are tried. Where
    an earlier start can't win any more, it is given up for good."""
    active, counts = np.unique(days, return_counts=True)
    cuts = np.union1d(active, active + 1)
    before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(active, cuts)]  # revisions before each cut
    price = np.log(cuts[-1] - cuts[0])
    cost, start = np.zeros(len(cuts)), np.zeros(len(cuts), np.int64)
    open_ = np.zeros(1, np.int64)
    for end in range(1, len(cuts)):
        n, length = before[end] - before[open_], cuts[end] - cuts[open_]
        total = cost[open_] - n * np.log(np.maximum(n, 1) / length)
        best = total.argmin()
        cost[end], start[end] = total[best] + price, open_[best]
        open_ = np.append(open_[total <= cost[end]], end)
    ends = [len(cuts) - 1]
    while start[ends[-1]] > 0:
        ends.append(start[ends[-1]])
    ends = np.array(ends[::-1])
    starts = np.concatenate([[0], ends[:-1]])
    return cuts[starts], cuts[ends], before[ends] - before[starts]


def edit_bursts(history: DataFrame) -> DataFrame:
    """(page_id, start_day, end_day, n_revisions, is_burst): the periods of each article's
    life from its first to its last revision, in UTC days, both ends included. A burst is
    a period with more revisions a day than the whole life. A page stored twice counts once;
    pages without revisions give no rows. Only the pages' timestamps are read."""
    pages = article_pages(history).select(F.col("h_id").alias("page_id"), F.transform(
        F.array_compact("h_revisions.r_timestamp"), lambda t: F.floor(t / 86400).cast("int")).alias("days")).dropDuplicates(["page_id"])

    def divide(batches):
        for batch in batches:
            rows = []
            for page_id, days in zip(batch.column(0).to_pylist(), batch.column(1)):
                if len(days):
                    first, after, n = even_periods(days.values.to_numpy().astype(np.int64))
                    burst = n * (after[-1] - first[0]) > n.sum() * (after - first)
                    rows.append((np.full(len(n), page_id), first, after - 1, n, burst))
            columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0)] * 5
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(t.to_pandas_dtype()), t) for c, t in zip(columns, types)],
                                             ["page_id", "first", "last", "n_revisions", "is_burst"])

    periods = pages.mapInArrow(divide, "page_id long, first int, last int, n_revisions long, is_burst boolean")
    return periods.select("page_id", F.date_from_unix_date("first").alias("start_day"),
                          F.date_from_unix_date("last").alias("end_day"), "n_revisions", "is_burst")
