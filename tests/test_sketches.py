"""Approximate queries against exact answers computed by DuckDB."""

from __future__ import annotations

import math
import os

import pytest
from inputs import DATA_ROOT, duck_for

from playmart.operators import sketches
from playmart.plans import analytics_jobs as jobs
from playmart.sources import tables

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_listeners_within_five_percent(spark, folder):
    d = os.path.join(DATA_ROOT, folder)
    exact = dict(duck_for(d).execute(
        "SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(DISTINCT user_id) FROM app_log "
        "WHERE page = 'NextSong' AND user_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in jobs.approx_daily_listeners(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_daily_sketches_merge_over_any_split(spark):
    d = os.path.join(DATA_ROOT, "sf0.01")
    log = tables.app_log(spark, d)
    a, b = log.randomSplit([0.3, 0.7], seed=7)
    merged = sketches.merge_daily_sketches(
        sketches.daily_listener_sketches(a).unionByName(sketches.daily_listener_sketches(b))
    )
    whole = {r[0]: r[1] for r in sketches.approx_daily_listeners(log).collect()}
    for day, est in merged.collect():
        assert abs(est - whole[day]) <= 0.05 * whole[day] + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_songs_per_listener(spark, folder):
    d = os.path.join(DATA_ROOT, folder)
    exact = dict(duck_for(d).execute(
        "SELECT user_id, count(DISTINCT (song, artist)) FROM app_log "
        "WHERE page = 'NextSong' AND user_id IS NOT NULL AND song IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in jobs.approx_distinct_songs_per_listener(spark, d).collect()}
    assert set(got) == set(exact)
    for user, v in exact.items():
        assert abs(got[user] - v) <= (1 if v < 20 else 0.05 * v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_length_quantiles_rank_error(spark, folder):
    d = os.path.join(DATA_ROOT, folder)
    con = duck_for(d)
    for level, p50, p90, p99 in jobs.approx_play_length_quantiles(spark, d).collect():
        lengths = [r[0] for r in con.execute(
            "SELECT length FROM app_log WHERE page = 'NextSong' AND length IS NOT NULL AND level = ?",
            [level]).fetchall()]
        n = len(lengths)
        for q, v in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            assert v in set(lengths)
            assert sum(x < v for x in lengths) / n <= q + 0.01
            assert sum(x <= v for x in lengths) / n >= q - 0.01


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, folder):
    d = os.path.join(DATA_ROOT, folder)
    con = duck_for(d)
    exact = {(s, a): c for s, a, c in con.execute(
        "SELECT song, artist, count(*) FROM app_log WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY ALL"
    ).fetchall()}
    n = sum(exact.values())
    got = {(r[0], r[1]): r[2] for r in jobs.approx_heavy_hitter_songs(spark, d).collect()}
    for pair, c in exact.items():
        if c >= 0.01 * n:
            assert pair in got
    for pair, est in got.items():
        assert exact[pair] >= 0.009 * n
        assert exact[pair] <= est <= exact[pair] + 0.001 * n


def test_heavy_hitters_with_tiny_summaries(spark):
    # A summary of 10 counters per task must still give valid upper bounds.
    d = os.path.join(DATA_ROOT, "sf0.01")
    log = tables.app_log(spark, d).repartition(4)
    got = sketches.approx_heavy_hitter_songs(log, share=0.05, error=0.1).collect()
    exact = {(r[0], r[1]): r[2] for r in log.where("page = 'NextSong' and song is not null")
             .groupBy("song", "artist").count().collect()}
    for r in got:
        assert r[2] >= exact[(r[0], r[1])]


@pytest.mark.parametrize("folder", FOLDERS)
def test_sampled_plays_by_hour_bound(spark, folder):
    d = os.path.join(DATA_ROOT, folder)
    exact = dict(duck_for(d).execute(
        "SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER), count(*) FROM app_log "
        "WHERE page = 'NextSong' GROUP BY 1").fetchall())
    got = jobs.sampled_plays_by_hour(spark, d).collect()
    for hour, est in got:
        n = exact[hour]
        assert abs(est - n) <= 4 * math.sqrt(99 * n) + 100
    again = sorted(jobs.sampled_plays_by_hour(spark, d).collect())
    assert sorted(got) == again
