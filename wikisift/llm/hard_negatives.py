"""Mine hard negatives: rows of another label that score nearly as high as a positive.

All scores are exact inner products of whole numbers. The candidates are dealt into
blocks, and a cover tree over each block rules out most of it: every node is a row
whose covering radius bounds the products of all rows below it. Anchors meet the
blocks in a grid of tasks of bounded size, so no task holds all rows or all anchors,
and only the few best rows of each task are shuffled on."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wikisift.llm.common import written


class CoverTree:
    """A cover tree over the rows of a matrix for searches by inner product.

    A further component gives all rows one norm, so that near rows have near
    products. Children lie side by side and each row is a node once: `order` tells
    which row a node is, `radius` how far any row below it lies from it."""

    def __init__(self, rows: np.ndarray):
        squares = (rows.astype(float) ** 2).sum(axis=1)
        points = np.column_stack([rows, np.sqrt(squares.max() - squares)]).astype(float)
        n, made = len(rows), 1
        self.order, self.radius = np.zeros(n, np.int64), np.zeros(n)
        self.first, self.count = np.zeros(n, np.int64), np.zeros(n, np.int64)
        below = {0: np.arange(1, n)}
        for node in range(n):
            members = below.pop(node, ())
            if not len(members):
                continue
            far = np.linalg.norm(points[members] - points[self.order[node]], axis=1)
            self.first[node], self.radius[node], reach = made, far.max(), far.max()
            while len(members):
                # Rows beyond half the reach go below nodes that cover them within it; the
                # others are divided more finely. Whole numbers that lie closer than 1 are equal.
                reach /= 2
                outside = far > reach if reach >= 0.5 else far >= 0
                for center, covered in _covers(points, members[outside], reach):
                    self.order[made], below[made] = center, covered
                    made += 1
                members, far = members[~outside], far[~outside]
            self.count[node] = made - self.first[node]
        self.rows = np.ascontiguousarray(rows[self.order])

    def search(self, query: np.ndarray, wanted: np.ndarray, least: float, tops: np.ndarray, k: int
               ) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, scores) that hold the k highest scores of wanted nodes at or below each
        of `tops`, with all ties, as far as they are `least` or more.

        The most promising node is opened first. One whose bounds lie outside
        [least, highest top] is skipped, and `least` rises with what is found."""
        norm = math.sqrt(float(query @ query)) * (1 + 1e-9)
        lowest, highest = tops.min(), tops.max()
        score = self.rows[:1] @ query
        nodes = np.flatnonzero((score >= least) & (score <= highest) & wanted[:1])
        scores = score[nodes]
        open_ = [(-math.inf, 0)]
        while open_:
            bound, node = heapq.heappop(open_)
            if -bound < least:
                break
            a, b = self.first[node], self.first[node] + self.count[node]
            score = self.rows[a:b] @ query
            hit = np.flatnonzero((score >= least) & (score <= highest) & wanted[a:b])
            if len(hit):
                nodes, scores = np.concatenate([nodes, hit + a]), np.concatenate([scores, score[hit]])
                inside = scores[scores <= lowest]
                if len(inside) >= k:
                    least = max(least, np.partition(inside, len(inside) - k)[len(inside) - k])
                    nodes, scores = nodes[scores >= least], scores[scores >= least]
            spread = norm * self.radius[a:b] + 1e-3
            for child in np.flatnonzero((self.count[a:b] > 0) & (score + spread >= least) & (score - spread <= highest)):
                heapq.heappush(open_, (-(score[child] + spread[child]), int(a + child)))
        return nodes, scores


def _covers(points: np.ndarray, members: np.ndarray, reach: float) -> Iterator[tuple[int, np.ndarray]]:
    """Divide members, all of one norm, into (center, the others within reach of it)."""
    if reach < 0.5:
        yield from ((center, members[:0]) for center in members)
        return
    own, open_ = points[members], np.ones(len(members), bool)
    least = (own[:1] ** 2).sum() - reach ** 2 / 2  # the product of two points of this norm at that distance
    while open_.any():
        centers = np.flatnonzero(open_)[:256]
        for center, products in zip(centers, own[centers] @ own.T):
            if open_[center]:
                open_[center] = False
                covered = np.flatnonzero(open_ & (products >= least))
                open_[covered] = False
                yield members[center], members[covered]


def _matrix(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """The scaled vectors as rows of a matrix; shorter ones end in zeros. Products are
    exact in doubles up to 2^53, and beyond that in 64-bit integers."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), lengths.max(initial=1)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy().astype(float) * scale)
    return rows if rows.shape[1] * np.abs(rows).max() ** 2 < 2 ** 53 else rows.astype(np.int64)


def _best_in_cell(cell: pa.Table, k: int, scale: int, same_label: bool) -> pa.Table:
    """The best rows of one block of candidates for each window of one block of anchors."""
    rows, is_anchor = _matrix(cell["embedding"].combine_chunks(), scale), cell["is_anchor"].to_numpy()
    ids, labels = cell["id"].to_numpy(), cell["label"].to_numpy()
    anchors, rest = np.flatnonzero(is_anchor), np.flatnonzero(~is_anchor)
    found = []
    if len(anchors) and len(rest):
        tree = CoverTree(rows[rest])
        node_ids, node_labels = ids[rest][tree.order], labels[rest][tree.order]
        for anchor, near in zip(anchors, cell["near"].take(pa.array(anchors)).to_pylist()):
            wanted = ((node_labels == labels[anchor]) == same_label) & (node_ids != ids[anchor])
            # A positive that scores p wants negatives s with 50 p <= 100 s <= 95 p.
            tops = np.array([p * 95 // 100 for p in near or ()] or [np.inf])
            leasts = [-(-p // 2) for p in near or ()] or [-np.inf]
            nodes, scores = tree.search(rows[anchor], wanted, min(leasts), tops, k)
            order = np.lexsort((node_ids[nodes], -scores))
            nodes, scores = nodes[order], scores[order]
            for window, (top, least) in enumerate(zip(tops, leasts)):
                at = np.searchsorted(-scores, -top)
                found += [(ids[anchor], window, node_ids[node], int(score))
                          for node, score in zip(nodes[at:at + k], scores[at:at + k]) if score >= least]
    columns = zip(*found) if found else ([], [], [], [])
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                                ["anchor_id", "window", "id", "score"])


def _best(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], k: int, scale: int, same_label: bool) -> DataFrame:
    """(anchor_id, window, rank, id, score): the k best rows for each window of each anchor."""
    def dealt(df: DataFrame, own: int, name: str, others: int, other_name: str) -> DataFrame:
        return df.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")) \
            .withColumn(other_name, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    near = F.lit(None).cast("array<long>")
    cells = dealt(anchors.withColumn("is_anchor", F.lit(True)), blocks[0], "row", blocks[1], "column").unionByName(
        dealt(rows.withColumns({"is_anchor": F.lit(False), "near": near}), blocks[1], "column", blocks[0], "row"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return cells.groupBy("row", "column").applyInArrow(
        lambda cell: _best_in_cell(cell, k, scale, same_label), "anchor_id long, window int, id long, score long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, scale: int = 256,
                   block: int = 1 << 13) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    vectors has vec_id, label and embedding; anchors is some of its rows. Each number
    of an embedding becomes floor(scale * number), and a score is an inner product. An
    anchor's positives are the highest-scoring other rows of its label; the negatives
    of each are the highest-scoring rows of other labels whose score is 50% to 95% of
    the positive's. The smaller vec_id comes first among equal scores.

    Rows without a vec_id or label, and those whose embedding is null, or holds a null
    or a number that isn't finite, take no part. Shorter embeddings end in zeros. An
    anchor is searched for once, as the row with the smallest label and embedding of its
    vec_id, and no row of its vec_id is a partner; other repeated rows count as often as
    they stand there. Further columns are ignored.

    A task holds about `block` candidates and at most twice as many anchors."""
    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite) \
            .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding")

    rows = usable(vectors)
    asked = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("own")).select("id", "own.*")
    blocks = 1 + asked.count() // (2 * block), 1 + rows.count() // block
    near = written(_best(asked.withColumn("near", F.lit(None).cast("array<long>")), rows, blocks, positives, scale, True)
                   .select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"),
                           F.col("score").alias("positive_score")), "positives")
    scores = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("near")) \
        .select(F.col("anchor_id").alias("id"), F.col("near.positive_score").alias("near"))
    return _best(asked.join(scores, "id"), rows, blocks, negatives, scale, False) \
        .withColumn("place", F.col("window") + 1).join(near, ["anchor_id", "place"]) \
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"))
