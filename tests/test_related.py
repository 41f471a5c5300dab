"""Related artists against a comparison of all audiences."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from inputs import MEDIUM
from playmart.plans import analytics_jobs, star_jobs


def audiences(plays):
    found = defaultdict(set)
    for artist, listener in plays:
        if artist is not None and listener is not None:
            found[artist].add(listener)
    return found


def similarities(found):
    """All positive similarities of each artist, largest first."""
    return {
        a: sorted((len(x & y) / len(x | y) for b, y in found.items() if b != a and x & y), reverse=True)
        for a, x in found.items()
    }


def by_artist(rows):
    best = defaultdict(list)
    for r in rows:
        best[r["artist_id"]].append(r["similarity"])
    return {a: pytest.approx(sorted(s, reverse=True)) for a, s in best.items()}


def test_related_artists_equal_a_full_comparison(spark):
    plays = [(r["artist_id"], r["user_id"]) for r in star_jobs.build_songplays_fact(spark, MEDIUM).collect()]
    found = audiences(plays)
    rows = analytics_jobs.related_artists(spark, MEDIUM).collect()
    assert {a: s[:10] for a, s in similarities(found).items() if s} == by_artist(rows)
    for r in rows:
        x, y = found[r["artist_id"]], found[r["related_artist_id"]]
        assert r["artist_id"] != r["related_artist_id"] and r["similarity"] == pytest.approx(len(x & y) / len(x | y))
