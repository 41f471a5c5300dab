"""Warehouse lifecycle: create, reset, load, append by name, resume, daily loads."""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import urlparse

import pytest

from playmart.operators import star
from playmart.session import scratch_dir
from playmart.sources import tables


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


@pytest.fixture(scope="module")
def expected(duck_small):
    def n(sql):
        return duck_small.execute(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]

    return {
        "staging_events": n("SELECT * FROM app_log"),
        "staging_songs": n("SELECT * FROM song_catalog"),
        "fact_songplays": n(star.SONGPLAYS_FACT_SQL),
        "dim_users": n(star.USER_DIM_SQL),
        "dim_songs": n(star.SONG_DIM_SQL),
        "dim_artists": n(star.ARTIST_DIM_SQL),
        "dim_time": n(star.TIME_DIM_SQL),
    }


def test_scratch_dirs_are_unique(spark):
    assert scratch_dir(spark, "x") != scratch_dir(spark, "x")


def scratch_root(spark) -> str:
    return urlparse(spark.sparkContext.getCheckpointDir()).path
