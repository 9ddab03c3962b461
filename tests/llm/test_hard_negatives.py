"""Hard negatives and the cover tree against plain scans."""

import math

import numpy as np
import pytest

from wikisift.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, rank string, near string"


def _scan(rows):
    """Plain search: every anchor (vec_id divisible by 5) against every row."""
    usable = sorted((v, l, np.floor(np.array(e, np.float32).astype(float) * 256)) for v, l, e in rows
                    if v is not None and l is not None and e is not None and all(x is not None and math.isfinite(x) for x in e))
    found = set()
    for v, label, own in usable:
        if v % 5:
            continue
        scored = sorted((-int(own @ e), w, l) for w, l, e in usable if w != v)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:3]
            found |= {(v, positive, rank, w, -p, -s) for rank, (s, w, _) in enumerate(near, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters, equal vectors, and rows that take no part."""
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(6, 8))
    vectors = [(centers[i % 6] * (1 + i % 2) + rng.normal(size=8) * 0.3).tolist() for i in range(300)]
    vectors += [vectors[7]] * 40 + [[0.0] * 8]
    rows = [(i, int(rng.integers(3)), v) for i, v in enumerate(vectors)]
    return rows + [(900, None, vectors[0]), (None, 1, vectors[0]), (905, 1, None), (910, 1, [None] * 8), (915, 1, [math.nan] * 8),
                   (920, 2, [math.inf] + [0.0] * 7)]


@pytest.mark.parametrize("block", [16, 10_000])
def test_negatives_match_a_scan_of_all_pairs(spark, rows, block):
    vectors = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(4)
    anchors = vectors.where("vec_id % 5 = 0")
    found = hard_negatives.hard_negatives(vectors, anchors.unionByName(anchors), block=block).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == _scan(rows)


def test_empty_tables_and_short_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(5, 1, [1.0, 0.0], "", "", ""), (6, 1, [1.0], "", "", ""), (7, 2, [0.7], "", "", ""),
                                 (8, 2, [], "", "", "")], SCHEMA)
    assert hard_negatives.hard_negatives(empty, empty).count() == 0
    assert hard_negatives.hard_negatives(one, empty).count() == 0
    found = hard_negatives.hard_negatives(one, one.where("vec_id = 5")).collect()
    assert [tuple(r) for r in found] == [(5, 6, 1, 7, 65536, 256 * 179)]


def test_the_tree_holds_each_row_once_within_its_radius():
    rng = np.random.default_rng(1)
    rows = np.floor(np.repeat(rng.normal(size=(40, 4)), 9, axis=0) * 100 + rng.integers(0, 3, (360, 4)))
    tree = hard_negatives.CoverTree(rows)
    assert sorted(tree.order) == list(range(360))

    def below(node):
        children = range(tree.first[node], tree.first[node] + tree.count[node])
        return [c for child in children for c in (child, *below(child))]

    for node in range(360):
        for other in below(node):
            assert np.linalg.norm(tree.rows[node] - tree.rows[other]) <= tree.radius[node] + 1e-6


def test_far_nodes_are_not_opened():
    rng = np.random.default_rng(2)
    centers = np.eye(16)[rng.integers(0, 16, 4000)] * 1000
    tree = hard_negatives.CoverTree(np.floor(centers + rng.normal(size=centers.shape) * 5))
    seen = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            seen.append(len(self))
            return np.asarray(self) @ other

    tree.rows = tree.rows.view(Counted)
    tree.search(np.eye(16)[0] * 1000, np.ones(4000, bool), -np.inf, np.array([np.inf]), 5)
    assert sum(seen) < 1000
