"""Graph algorithms, sketches and models against brute-force versions."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from tests.conftest import data_dir, duck
from wikisift.plans import jobs

EDGES_SQL = """
WITH arts AS (SELECT DISTINCT h_id, h_title FROM wiki_history WHERE h_namespace = 0),
t AS (SELECT h_title, min(h_id) AS id FROM arts GROUP BY 1)
SELECT DISTINCT l.pl_from, t.id FROM wiki_links l JOIN t ON t.h_title = l.pl_title
WHERE l.pl_namespace = 0 AND l.pl_from_namespace = 0 AND l.pl_from IN (SELECT h_id FROM arts)
  AND l.pl_from <> t.id"""


def _graph(folder):
    con = duck(folder)
    nodes = sorted(r[0] for r in con.execute(
        "SELECT DISTINCT h_id FROM wiki_history WHERE h_namespace = 0").fetchall())
    edges = con.execute(EDGES_SQL).fetchall()
    return nodes, edges


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_pagerank_matches_power_iteration(spark, dataset):
    folder = data_dir(dataset)
    nodes, edges = _graph(folder)
    n, d = len(nodes), 0.85
    out = defaultdict(list)
    for u, v in edges:
        out[u].append(v)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        nxt = {v: (1 - d) / n for v in nodes}
        dangling = sum(r[u] for u in nodes if not out[u])
        for u in nodes:
            for v in out[u]:
                nxt[v] += d * r[u] / len(out[u])
        for v in nodes:
            nxt[v] += d * dangling / n
        r = nxt
    got = {row.page_id: row.rank for row in jobs.article_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[v]) < 1e-9


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_components_match_union_find(spark, dataset):
    folder = data_dir(dataset)
    nodes, edges = _graph(folder)
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for v in nodes:
        comp[find(v)].append(v)
    want = {v: min(members) for members in comp.values() for v in members}
    got = {r.page_id: r.component for r in jobs.article_components(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_link_distances_match_bfs(spark, dataset):
    folder = data_dir(dataset)
    nodes, edges = _graph(folder)
    title = jobs.most_requested_title(spark, folder)
    con = duck(folder)
    start = con.execute("SELECT min(h_id) FROM wiki_history WHERE h_namespace = 0 AND h_title = ?",
                        [title]).fetchone()[0]
    want = {}
    if start is not None:
        adj = defaultdict(list)
        for u, v in edges:
            adj[u].append(v)
        want = {start: 0}
        q = deque([start])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in want:
                    want[v] = want[u] + 1
                    q.append(v)
    got = {r.page_id: r.hops for r in jobs.link_distance_from_subject(spark, folder).collect()}
    assert got == want


def _human_pages(folder):
    con = duck(folder)
    return con.execute("""
        SELECT h_id, rev.r_contributor.r_username AS name FROM
          (SELECT h_id, unnest(h_revisions) AS rev FROM wiki_history WHERE h_namespace = 0)
        WHERE rev.r_contributor.r_contributor_id <> -911 AND rev.r_contributor.r_username <> 'No name'
          AND rev.r_contributor.r_username <> 'script de conversion'
          AND lower(rev.r_contributor.r_username) NOT LIKE '%bot%'""").fetchall()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_editors_within_bounds(spark, dataset):
    folder = data_dir(dataset)
    exact = defaultdict(set)
    for h, name in _human_pages(folder):
        exact[h].add(name)
    got = {r.page_id: r.n_editors_est for r in jobs.approx_distinct_editors(spark, folder).collect()}
    assert set(got) == set(exact)
    for h, names in exact.items():
        assert abs(got[h] - len(names)) <= 0.05 * len(names)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_top_contributors_within_bounds(spark, dataset):
    folder = data_dir(dataset)
    counts = defaultdict(int)
    for _, name in _human_pages(folder):
        counts[name] += 1
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    c20 = ranked[min(19, len(ranked) - 1)]
    got = {r.contributeur: r.quantite_est for r in jobs.approx_top_contributors(spark, folder).collect()}
    assert len(got) == min(20, len(counts))
    for name, c in counts.items():
        if c > c20 + 0.01 * total:
            assert name in got
        if c < c20 - 0.01 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.01 * total


def test_approx_quantiles_are_present_values_near_target_rank(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    rows = con.execute("""
        SELECT DISTINCT h_namespace, h_id, rev.r_id, rev.r_text.r_text_bytes FROM
          (SELECT h_namespace, h_id, unnest(h_revisions) AS rev FROM wiki_history)
        WHERE rev.r_text.r_text_bytes <> -911""").fetchall()
    by_ns = defaultdict(list)
    for ns, _, _, b in rows:
        by_ns[ns].append(b)
    got = jobs.approx_revision_size_quantiles(spark, folder).collect()
    assert {r.h_namespace for r in got} == set(by_ns)
    for r in got:
        sizes = sorted(by_ns[r.h_namespace])
        n = len(sizes)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in sizes
            lo = sum(1 for s in sizes if s < v)
            hi = sum(1 for s in sizes if s <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_similar_contributors_recall_and_exactness(spark, dataset):
    folder = data_dir(dataset)
    sets = defaultdict(set)
    for h, name in _human_pages(folder):
        sets[name].add(h)
    names = sorted(n for n, s in sets.items() if len(s) >= 5)
    truth = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            truth[(a, b)] = j
    got = {(r.name_a, r.name_b): r.jaccard for r in jobs.similar_contributors(spark, folder).collect()}
    for pair, j in got.items():
        assert j >= 0.4 and abs(j - truth[pair]) < 1e-12
    strong = [p for p, j in truth.items() if j >= 0.6]
    found = sum(1 for p in strong if p in got)
    assert found >= 0.95 * len(strong)


def _made_up_history(spark, seed=3):
    """Made-up accounts for the test: bots edit every ten minutes around the
    clock, with tiny size changes and no comments; humans edit in daytime at
    irregular gaps with comments and larger changes."""
    import random
    from wikisift.schemas import HISTORY
    rnd = random.Random(seed)
    pages = {pid: [] for pid in range(1, 121)}
    rid = 1
    accounts = [(f"Acct{i}", i, i % 4 == 0) for i in range(1, 161)]
    for name, cid, bot in accounts:
        ts = 1_500_000_000 + rnd.randrange(0, 10_000_000)
        for _ in range(rnd.randrange(40, 80) if bot else rnd.randrange(5, 30)):
            ts += 600 if bot else rnd.randrange(3_600 * 5, 3_600 * 200)
            if not bot:
                ts = ts - ts % 86400 + 3600 * rnd.randrange(9, 20)
            pid = rnd.randrange(1, 121)
            pages[pid].append((ts, rid, name, cid, bot))
            rid += 1
    rows = []
    for pid, revs in pages.items():
        size, nested = 5000, []
        for ts, r, name, cid, bot in sorted(revs):
            size += rnd.randrange(-3, 4) if bot else rnd.randrange(-800, 900)
            nested.append((r, -911, ts, (name, cid, None), None,
                           None if bot else "copyedit", "wikitext", "text/x-wiki", (r, size), None))
        rows.append((f"Page {pid}", 0, pid, nested))
    # the label comes from the name rule, so bots get 'bot' in their names
    named = [(t, ns, pid, [(r[0], r[1], r[2], ((r[3][0] + "Bot") if r[5] is None else r[3][0], r[3][1], None),
                            *r[4:]) for r in nested]) for t, ns, pid, nested in rows]
    return spark.createDataFrame(named, HISTORY)


def test_bot_classifier_learns_behaviour_on_made_up_accounts(spark):
    from wikisift.operators.learning import bot_account_classifier
    rows = bot_account_classifier(_made_up_history(spark), test_share=0.3).where("is_test").collect()
    assert len(rows) >= 20
    acc = sum(r.label == r.predicted for r in rows) / len(rows)
    majority = max(sum(r.label for r in rows), sum(1 - r.label for r in rows)) / len(rows)
    assert acc > majority


def test_bot_classifier_scores_every_account(spark):
    folder = data_dir("sf0.01")
    got = jobs.bot_account_classifier(spark, folder).collect()
    accounts = {r[0] for r in duck(folder).execute("""
        SELECT DISTINCT rev.r_contributor.r_username FROM (SELECT unnest(h_revisions) AS rev FROM wiki_history)
        WHERE rev.r_contributor.r_contributor_id <> -911 AND rev.r_contributor.r_username <> 'No name'""").fetchall()}
    assert {r.contributor for r in got} == accounts
    assert all(0.0 <= r.p_bot <= 1.0 for r in got)
    assert all(r.label == int("bot" in r.contributor.lower()) for r in got)


def test_expert_recommender_ranks_candidates_for_thin_articles(spark):
    folder = data_dir("sf0.01")
    rows = jobs.expert_recommender(spark, folder).collect()
    assert rows
    by_page = defaultdict(list)
    for r in rows:
        by_page[r.page_id].append(r)
    for recs in by_page.values():
        assert [r.rank for r in sorted(recs, key=lambda r: r.rank)] == list(range(1, len(recs) + 1))
        scores = [r.score for r in sorted(recs, key=lambda r: r.rank)]
        assert scores == sorted(scores, reverse=True)


def _planted_similarity_history(spark, seed=11):
    """Made-up accounts for the test: pairs of accounts with planted article
    sets of known overlap, a hub article that every account edits, a name
    with 'bot' in it and an anonymous sentinel id, which must be ignored."""
    import random
    from wikisift.schemas import HISTORY
    rnd = random.Random(seed)
    sets = {}
    page = 2
    for g in range(40):
        n_shared, n_own = rnd.randrange(4, 12), rnd.randrange(0, 4)
        shared = list(range(page, page + n_shared))
        page += n_shared
        own_a = list(range(page, page + n_own))
        page += n_own
        own_b = list(range(page, page + n_own))
        page += n_own
        sets[f"Pair{g}a"] = set(shared + own_a + [1])
        sets[f"Pair{g}b"] = set(shared + own_b + [1])
    for i in range(60):
        sets[f"Loner{i}"] = {1, *rnd.sample(range(2, page), 5)}
    sets["Helperbot"] = set(sets["Pair0a"])
    edits = defaultdict(list)
    rid = 1
    for name, pages in sets.items():
        for pid in pages:
            edits[pid].append((rid, name, -911 if name == "Loner0" else rid))
            rid += 1
    rows = [(f"Page {pid}", 0, pid,
             [(r, -911, 1_500_000_000 + r, (name, cid, None), None, None, "wikitext",
               "text/x-wiki", (r, 100), None) for r, name, cid in revs])
            for pid, revs in edits.items()]
    humans = {n: s for n, s in sets.items() if n not in ("Helperbot", "Loner0")}
    return spark.createDataFrame(rows, HISTORY), humans


def test_similar_contributors_finds_planted_pairs(spark):
    from wikisift.operators.sketches import similar_contributors
    history, sets = _planted_similarity_history(spark)
    names = sorted(n for n, s in sets.items() if len(s) >= 5)
    truth = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
             for i, a in enumerate(names) for b in names[i + 1:]}
    got = {(r.name_a, r.name_b): r.jaccard for r in similar_contributors(history).collect()}
    for pair, j in got.items():
        assert j >= 0.4 and abs(j - truth[pair]) < 1e-12
    strong = [p for p, j in truth.items() if j >= 0.6]
    assert len(strong) >= 20
    assert sum(1 for p in strong if p in got) >= 0.95 * len(strong)
