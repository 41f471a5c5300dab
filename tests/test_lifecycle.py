"""Funnels, survival, royalties and unusual hours on small logs made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators import lifecycle, outages, royalties

HOUR = 3_600_000


def log(spark, rows):
    """App events of (user_id, page, ts, level, song, registration); everything else is alike."""
    given = spark.createDataFrame(rows, "user_id long, page string, ts long, level string, song string, registration double")
    return given.select(*[
        F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.EVENT_LOG.fields
    ])


def test_a_funnel_needs_order_and_time(spark):
    visits = [
        (1, "NextSong", 0), (1, "Upgrade", 23 * HOUR), (1, "Submit Upgrade", 24 * HOUR),  # exactly the limit
        (2, "NextSong", 0), (2, "Upgrade", 23 * HOUR), (2, "Submit Upgrade", 24 * HOUR + 1),  # one too late
        (3, "Upgrade", 5), (3, "NextSong", 5), (3, "Submit Upgrade", 9),  # not later than the first
        (4, "NextSong", 0), (4, "NextSong", 20 * HOUR), (4, "Upgrade", 25 * HOUR), (4, "Submit Upgrade", 40 * HOUR),  # a later start
        (None, "NextSong", 0),
    ]
    rows = [(*v, "free", None, None) for v in visits] * 2
    found = lifecycle.page_funnel(log(spark, rows)).orderBy("step").collect()
    assert [tuple(r) for r in found] == [(1, "NextSong", 4), (2, "Upgrade", 3), (3, "Submit Upgrade", 2)]
    nobody = lifecycle.page_funnel(log(spark, rows).limit(0)).collect()
    assert [r["listeners"] for r in nobody] == [0, 0, 0]


def test_listeners_still_active_lower_nothing(spark):
    day = 24 * HOUR
    rows = [
        (1, "NextSong", 0, "free", None, 0.0), (1, "Cancellation Confirmation", 2 * day, "free", None, 0.0),
        (2, "NextSong", 0, "free", None, 0.0), (2, "NextSong", 3 * day, "paid", None, 0.0),
        (3, "NextSong", 2 * day, "free", None, 0.0), (3, "NextSong", 2 * day, "free", None, 0.0),
    ]
    found = lifecycle.cancellation_survival(log(spark, rows)).orderBy("tenure_days").collect()
    assert [(r["tenure_days"], r["at_risk"], r["cancelled"]) for r in found] == [(0, 2, 0), (1, 2, 0), (2, 3, 1), (3, 1, 0)]
    assert [r["survival"] for r in found] == pytest.approx([1, 1, 2 / 3, 2 / 3])


def test_subscriptions_add_up_to_paying_listeners(spark):
    rows = [(u, "NextSong", i * 1000 + u, "paid", song, None) for u in (1, 2, 3) for i, song in enumerate("abcab"[: u + 1])]
    events = log(spark, rows).withColumn("artist", F.lit("x"))
    catalog = spark.createDataFrame([("a", "x", "A1"), ("a", "x", "A2"), ("a", "x", "A2"), ("b", "x", "B")], "title string, artist_name string, artist_id string")
    found = {r["artist_id"]: r for r in royalties.artist_royalty_shares(events, catalog).collect()}
    assert sum(r["subscriptions"] for r in found.values()) == pytest.approx(3)
    assert found["A1"]["subscriptions"] == found["A2"]["subscriptions"] == pytest.approx((1 / 2 + 1 / 3 + 2 / 4) / 2)
    assert found[None]["plays"] == 2 and found["B"]["listeners"] == 3


def test_an_outage_is_found(spark):
    rows = [(u, "NextSong", h * HOUR + u, "free", None, None) for h in range(6 * 168) for u in range(10) if h != 500]
    found = outages.unusual_play_hours(log(spark, rows)).collect()
    assert [(r["plays"], r["usual"], r["spread"]) for r in found] == [(0, 10.0, 0.0)]
