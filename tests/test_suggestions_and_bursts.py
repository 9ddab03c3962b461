"""Suggested titles and bursts of editing against plain versions."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from tests.conftest import data_dir
from wikisift.operators import suggestions
from wikisift.operators.bursts import even_periods
from wikisift.plans import jobs


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def _nearest(unresolved, articles, k=3):
    rows = set()
    for title in unresolved:
        near = sorted((_edits(title.lower(), t.lower()), t) for t in articles if abs(len(t) - len(title)) <= 2)
        rows |= {(title, rank, t, articles[t], d) for rank, (d, t) in enumerate([n for n in near if n[0] <= 2][:k], 1)}
    return rows


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_suggestions_match_all_pairs(spark, folder):
    folder = data_dir(folder)
    articles = {}
    for r in spark.read.parquet(f"{folder}/wiki_history.parquet").where("h_namespace = 0").select("h_title", "h_id").collect():
        articles[r.h_title] = min(r.h_id, articles.get(r.h_title, r.h_id))
    asked = {r.title.replace("_", " ") for r in spark.read.parquet(f"{folder}/expert_requests.parquet").collect()}
    links = spark.read.parquet(f"{folder}/wiki_links.parquet").where("pl_namespace = 0 AND pl_from_namespace = 0")
    asked |= {r.pl_title for r in links.select("pl_title").distinct().collect()}
    got = jobs.suggest_titles(spark, folder).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == _nearest(asked - set(articles), articles)


def test_index_of_titles_stays_out_of_the_driver(spark):
    got = jobs.suggest_titles(spark, data_dir("sf0.001"))
    got.collect()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key#" in plan and "BroadcastHashJoin [key#" not in plan


def test_every_kind_of_edit_is_found_at_every_length(spark):
    rng = random.Random(6)
    titles = {"".join(rng.choices("abcdé ", k=n)): n for n in [*range(1, 45), 120] for _ in range(2)}
    asked = []
    for title in titles:
        letters = list(title)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randint(0, 1)] = rng.choices("aXé", k=rng.randint(0, 1))
        asked.append("".join(letters))
    history = spark.createDataFrame([(t, 0, i) for t, i in titles.items()], "h_title string, h_namespace long, h_id long")
    links = spark.createDataFrame([], "pl_from long, pl_namespace long, pl_title string, pl_from_namespace long")
    requests = spark.createDataFrame([(t,) for t in asked], "title string")
    got = suggestions.suggest_titles(history, links, requests).collect()
    assert set(map(tuple, got)) == _nearest(set(asked) - set(titles), titles)


def _cost(periods, whole):
    return sum(math.log(whole) - (n * math.log(n / length) if n else 0) for length, n in periods)


def test_periods_cost_no_more_than_any_other():
    rng = random.Random(8)
    for _ in range(150):
        days = [rng.choice([rng.randint(0, 40), 7, rng.randint(20, 24)]) for _ in range(rng.choice([1, 2, 8, 60]))]
        first, whole, counts = min(days), max(days) - min(days) + 1, Counter(days)
        least = [0.0]
        for end in range(1, whole + 1):
            n, costs = 0, []
            for start in range(end - 1, -1, -1):
                n += counts[first + start]
                costs.append(least[start] + _cost([(end - start, n)], whole))
            least.append(min(costs))
        starts, ends, n = even_periods(np.array(days))
        assert starts[0] == first and ends[-1] == first + whole and (starts[1:] == ends[:-1]).all() and n.sum() == len(days)
        assert _cost(zip((ends - starts).tolist(), n.tolist()), whole) == pytest.approx(least[-1], abs=1e-6)


def test_bursts_cover_each_article_once(spark):
    folder = data_dir("odd")
    lives = {}
    for page in spark.read.parquet(f"{folder}/wiki_history.parquet").where("h_namespace = 0").collect():
        if page.h_revisions:
            lives[page.h_id] = [date(1970, 1, 1) + timedelta(days=r.r_timestamp // 86400) for r in page.h_revisions]
    found = {}
    for row in jobs.edit_bursts(spark, folder).orderBy("page_id", "start_day").collect():
        found.setdefault(row.page_id, []).append(row)
    assert found.keys() == lives.keys()
    for page_id, periods in found.items():
        days = lives[page_id]
        pace = len(days) / ((max(days) - min(days)).days + 1)
        assert periods[0].start_day == min(days) and periods[-1].end_day == max(days)
        assert all(a.end_day + timedelta(days=1) == b.start_day for a, b in zip(periods, periods[1:]))
        for p in periods:
            assert p.n_revisions == sum(p.start_day <= d <= p.end_day for d in days)
            length = (p.end_day - p.start_day).days + 1
            assert p.is_burst == (p.n_revisions / length > pace) or math.isclose(p.n_revisions / length, pace)
