"""Co-play graph: PageRank and components against a brute-force pair graph.

The brute force builds artist pairs explicitly with numpy on the small
inputs only, to check the incidence-based Spark versions.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from inputs import DATA_ROOT

from playmart import session
from playmart.operators import graph
from playmart.plans import analytics_jobs as jobs
from playmart.plans import star_jobs


def _sessions(spark, d):
    fact = star_jobs.build_songplays_fact(spark, d)
    rows = fact.where("artist_id is not null").select("session_id", "artist_id").distinct().collect()
    by_session = defaultdict(set)
    for s, a in rows:
        by_session[s].add(a)
    return by_session


def _brute_rank(by_session):
    artists = sorted({a for s in by_session.values() for a in s})
    idx = {a: i for i, a in enumerate(artists)}
    n = len(artists)
    w = np.zeros((n, n))
    for members in by_session.values():
        m = sorted(members)
        for a in m:
            for b in m:
                if a != b:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        spread = np.divide(r, out, out=np.zeros(n), where=out > 0)
        nr = 0.15 / n + 0.85 * (w @ spread + dangling / n)
        if np.abs(nr - r).max() < 1e-15:
            r = nr
            break
        r = nr
    return dict(zip(artists, r))


def _brute_components(by_session):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in by_session.values():
        m = sorted(members)
        for a in m:
            find(a)
        for b in m[1:]:
            ra, rb = find(m[0]), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for a in list(parent):
        comps[find(a)].append(a)
    return {a: min(members) for members in comps.values() for a in members}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_coplay_rank_matches_dense_solution(spark, folder):
    d = os.path.join(DATA_ROOT, folder)
    want = _brute_rank(_sessions(spark, d))
    got = {r[0]: r[1] for r in jobs.artist_coplay_rank(spark, d).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[a] - want[a]) for a in want) < 1e-9


def test_coplay_rank_takes_few_steps_where_ranks_settle_slowly(spark, monkeypatch):
    # A chain of artists made up for this test, each heard together with the next one.
    plays = [(s, f"A{a:02d}") for s in range(30) for a in (s, s + 1)]
    cuts = []
    monkeypatch.setattr(graph, "cut_lineage", lambda df: cuts.append(1) or session.cut_lineage(df))
    ranks = graph.artist_coplay_rank(spark.createDataFrame(plays, "session_id long, artist_id string")).collect()
    assert abs(sum(r["rank"] for r in ranks) - 1.0) < 1e-9 and len(ranks) == 31
    # Three tables and one cut for every five steps.
    assert len(cuts) <= 3 + 9


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_coplay_components_match_union_find(spark, folder):
    d = os.path.join(DATA_ROOT, folder)
    want = _brute_components(_sessions(spark, d))
    got = {r[0]: r[1] for r in jobs.artist_coplay_components(spark, d).collect()}
    assert got == want
