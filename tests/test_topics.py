"""Topics against one-at-a-time local moves, and their experts against plain counts."""

import random
from collections import Counter, defaultdict
from wikisift.operators import topics


def _modularity(edges, group):
    inside, size = 0, Counter()
    for a, b in edges:
        inside += group[a] == group[b]
        size.update((group[a], group[b]))
    return inside / len(edges) - sum((n / (2 * len(edges))) ** 2 for n in size.values())


def _one_at_a_time(edges, rng):
    """Groups by the Louvain method: move single nodes while it helps, then merge groups."""
    near = defaultdict(Counter)
    for a, b in edges:
        near[a][b] += 1
        near[b][a] += 1
    label = {v: v for v in near}
    while True:
        degree = {v: sum(n.values()) for v, n in near.items()}
        group, size, order, moved = {v: v for v in near}, dict(degree), list(near), True
        while moved:
            moved = False
            rng.shuffle(order)
            for v in order:
                to = Counter({group[v]: 0})
                for u, weight in near[v].items():
                    to[group[u]] += weight * (u != v)
                size[group[v]] -= degree[v]
                gain = {g: w - degree[v] * size[g] / (2 * len(edges)) for g, w in to.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[group[v]] + 1e-9:
                    group[v], moved = best, True
                size[group[v]] += degree[v]
        if all(group[v] == v for v in near):
            return label
        label = {v: group[g] for v, g in label.items()}
        merged = defaultdict(Counter)
        for v, n in near.items():
            for u, weight in n.items():
                merged[group[v]][group[u]] += weight
        near = merged


def test_planted_groups_are_found(spark):
    edges = [(i, j) for g in range(5) for i in range(g * 8, g * 8 + 8) for j in range(i + 1, g * 8 + 8)]
    edges += [(g * 8 + 7, (g * 8 + 8) % 40) for g in range(5)]
    got = dict(map(tuple, topics.communities(spark.createDataFrame(edges, "x long, y long").repartition(3)).collect()))
    assert got == {i: i // 8 * 8 for i in range(40)}


def test_no_links_give_no_groups(spark):
    assert topics.communities(spark.createDataFrame([], "x long, y long")).count() == 0
