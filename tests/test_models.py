"""Listener models: score ranges, coverage, clustering consistency, recommendation rules."""

from __future__ import annotations

import os

import numpy as np
from inputs import DATA_ROOT
from pyspark.sql import functions as F
from playmart.plans import analytics_jobs as jobs
from playmart.plans import star_jobs
from playmart.sources import tables

D = os.path.join(DATA_ROOT, "sf0.01")


def test_cancellation_risk_scores_every_listener(spark):
    got = jobs.cancellation_risk(spark, D)
    users = tables.app_log(spark, D).where("user_id is not null").select("user_id").distinct().count()
    rows = got.collect()
    assert len(rows) == users
    assert all(0.0 <= r["risk"] <= 1.0 for r in rows)
    churned = [r["risk"] for r in rows if r["cancelled"]]
    stayed = [r["risk"] for r in rows if not r["cancelled"]]
    assert churned and np.mean(churned) > np.mean(stayed)


def test_upgrade_propensity_ranks_upgraders_higher(spark):
    rows = jobs.upgrade_propensity(spark, D).collect()
    up = [r["propensity"] for r in rows if r["upgraded"]]
    rest = [r["propensity"] for r in rows if not r["upgraded"]]
    assert up and rest and np.mean(up) > np.mean(rest)


def test_recommendations_are_unheard_catalog_songs(spark):
    recs = jobs.song_recommendations(spark, D)
    fact = star_jobs.build_songplays_fact(spark, D).where("song_id is not null and user_id is not null")
    heard = {(r[0], r[1]) for r in fact.select("user_id", "song_id").distinct().collect()}
    catalog = {r[0] for r in tables.song_catalog(spark, D).select("song_id").distinct().collect()}
    rows = recs.collect()
    assert rows
    assert all((r["user_id"], r["song_id"]) not in heard for r in rows)
    assert all(r["song_id"] in catalog for r in rows)
    per_user = {}
    for r in rows:
        per_user.setdefault(r["user_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) == 10 for v in per_user.values())
    listeners = {u for u, _ in heard}
    assert set(per_user) == listeners


def test_every_listener_now_on_free_has_a_propensity(spark):
    scored = {r["user_id"] for r in jobs.upgrade_propensity(spark, D).collect()}
    latest = tables.app_log(spark, D).where("user_id is not null").groupBy("user_id").agg(F.max_by("level", "ts").alias("level"))
    now_free = {r["user_id"] for r in latest.where("level = 'free'").collect()}
    assert now_free and now_free <= scored
