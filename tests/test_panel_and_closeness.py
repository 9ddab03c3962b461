"""The panel against choosing one by one, closeness against solving for it."""

import random
from collections import defaultdict

import numpy as np

from tests.conftest import data_dir
from wikisift.operators import panel
from wikisift.plans import jobs


def _check_panel(members, experts):
    pages = defaultdict(set)
    for page, name in experts:
        pages[name].add(page)
    for place, (position, name, n_new) in enumerate(sorted(members), 1):
        assert position == place and n_new == len(pages[name]) == max(map(len, pages.values())) > 0
        covered = set(pages[name])
        for rest in pages.values():
            rest -= covered
    assert not any(pages.values())


def test_every_member_adds_most(spark):
    rng = random.Random(3)
    experts = [(page, f"name {int(rng.paretovariate(0.7)) % 60}") for page in range(300) for _ in range(3)]
    got = panel.covering_panel(spark.createDataFrame(experts, "page_id long, contributeur string"))
    _check_panel([tuple(r) for r in got.collect()], experts)


def test_no_experts_give_no_panel(spark):
    assert panel.covering_panel(spark.createDataFrame([], "page_id long, contributeur string")).collect() == []


def test_panel_of_the_wiki(spark):
    folder = data_dir("odd")
    experts = [(r.page_id, r.contributeur) for r in jobs.experts_per_article(spark, folder).collect()]
    _check_panel([tuple(r) for r in jobs.expert_panel(spark, folder).collect()], experts)


def _solved(edges, subject):
    ids = sorted({subject, *(v for e in edges for v in e)})
    at = {v: i for i, v in enumerate(ids)}
    moves = np.zeros((len(ids), len(ids)))
    for a, b in edges:
        moves[at[a], at[b]] = moves[at[b], at[a]] = 1
    moves[moves.sum(1) == 0, moves.sum(1) == 0] = 1
    moves /= np.maximum(moves.sum(1, keepdims=True), 1)
    start = np.eye(len(ids))[at[subject]]
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - 0.85 * moves.T, 0.15 * start)))


def _joins_of_rounds(monkeypatch, module):
    """The plans of all tables that the module's rounds store from now on."""
    plans, store = [], module.kept

    def kept(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, purpose)
    monkeypatch.setattr(module, "kept", kept)
    return plans


def test_rounds_of_a_panel_broadcast_nothing(spark, monkeypatch):
    from wikisift.operators import panel
    plans = _joins_of_rounds(monkeypatch, panel)
    experts = spark.createDataFrame([(1, "Ann"), (1, "Bob"), (2, "Ann"), (3, "Cid")], "page_id long, contributeur string")
    assert [tuple(r) for r in panel.covering_panel(experts).orderBy("position").select("contributeur", "n_new").collect()] \
        == [("Ann", 2), ("Cid", 1)]
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_rounds_of_core_numbers_broadcast_nothing(spark, monkeypatch):
    from wikisift.operators import cores
    plans = _joins_of_rounds(monkeypatch, cores)
    edges = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4)], "a long, b long")
    assert sorted(map(tuple, cores.core_numbers(edges).collect())) == [(1, 2), (2, 2), (3, 2), (4, 1)]
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)
