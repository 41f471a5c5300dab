"""Listener analytics, catalog profiling and quality audits against DuckDB statements.

Runs on sf0.001, sf0.01 and the small copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows
from inputs import DATA_ROOT, duck_for
from pyspark.sql import functions as F

from playmart.operators import catalog, charts, concurrency, flat, lifecycle, listening, outages, quality, royalties
from playmart.plans import analytics_jobs as jobs

CASES = [
    (jobs.advert_exposure, listening.ADVERT_EXPOSURE_SQL),
    (jobs.error_rate_by_hour, listening.ERROR_RATE_BY_HOUR_SQL),
    (jobs.page_actions_by_level, listening.PAGE_ACTIONS_BY_LEVEL_SQL),
    (jobs.daily_active_listeners, listening.DAILY_ACTIVE_LISTENERS_SQL),
    (jobs.listening_time_by_user, listening.LISTENING_TIME_BY_USER_SQL),
    (jobs.plays_by_platform, listening.PLAYS_BY_PLATFORM_SQL),
    (jobs.repeat_listens_same_day, listening.REPEAT_LISTENS_SAME_DAY_SQL),
    (jobs.top_songs_per_day, listening.TOP_SONGS_PER_DAY_SQL),
    (jobs.session_summary, listening.SESSION_SUMMARY_SQL),
    (jobs.sessions_by_inactivity, listening.SESSIONS_BY_INACTIVITY_SQL),
    (jobs.level_changes_by_user, listening.LEVEL_CHANGES_BY_USER_SQL),
    (jobs.user_level_history, listening.USER_LEVEL_HISTORY_SQL),
    (jobs.cancelled_listeners, listening.CANCELLED_LISTENERS_SQL),
    (jobs.weekly_retention_cohorts, listening.WEEKLY_RETENTION_COHORTS_SQL),
    (jobs.song_transition_pairs, listening.SONG_TRANSITION_PAIRS_SQL),
    (jobs.artist_catalog_sizes, catalog.ARTIST_CATALOG_SIZES_SQL),
    (jobs.songs_by_release_decade, catalog.SONGS_BY_RELEASE_DECADE_SQL),
    (jobs.artist_geo_grid, catalog.ARTIST_GEO_GRID_SQL),
    (jobs.catalog_duplicate_key_audit, catalog.CATALOG_DUPLICATE_KEY_AUDIT_SQL),
    (jobs.canonical_artist_dim, catalog.CANONICAL_ARTIST_DIM_SQL),
    (jobs.event_log_quality_report, quality.EVENT_LOG_QUALITY_REPORT_SQL),
    (jobs.catalog_match_rate_by_day, quality.CATALOG_MATCH_RATE_BY_DAY_SQL),
    (jobs.unmatched_play_pairs, quality.UNMATCHED_PLAY_PAIRS_SQL),
    (jobs.normalized_catalog_match, quality.NORMALIZED_CATALOG_MATCH_SQL),
    (jobs.play_length_mismatch, quality.PLAY_LENGTH_MISMATCH_SQL),
    (jobs.artist_royalty_shares, royalties.ARTIST_ROYALTY_SHARES_SQL),
    (jobs.page_funnel, lifecycle.PAGE_FUNNEL_SQL),
    (jobs.cancellation_survival, lifecycle.CANCELLATION_SURVIVAL_SQL),
    (jobs.unusual_play_hours, outages.UNUSUAL_PLAY_HOURS_SQL),
    (jobs.plays_by_chart_place, charts.PLAYS_BY_CHART_PLACE_SQL),
    (jobs.peak_concurrent_plays, concurrency.PEAK_CONCURRENT_PLAYS_SQL),
    (jobs.compact_upsert_log, charts.COMPACT_UPSERT_LOG_SQL),
    (jobs.build_flat_songplays, flat.FLAT_SONGPLAYS_SQL),
    (jobs.listener_region_rollup, listening.LISTENER_REGION_ROLLUP_SQL),
]

FOLDERS = ["sf0.001", "sf0.01", "odd"]
_ducks: dict[str, object] = {}


def _duck(folder: str):
    if folder not in _ducks:
        _ducks[folder] = duck_for(os.path.join(DATA_ROOT, folder))
    return _ducks[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, folder):
    data_dir = os.path.join(DATA_ROOT, folder)
    assert_same_rows(job(spark, data_dir), _duck(folder), sql)


def test_quality_report_has_every_rule(spark):
    rules = {r["rule"] for r in jobs.event_log_quality_report(spark, os.path.join(DATA_ROOT, "odd")).collect()}
    assert rules == set(quality.QUALITY_RULES)


def test_exact_matches_survive_normalized_lookup(spark):
    from playmart.plans import star_jobs

    data_dir = os.path.join(DATA_ROOT, "sf0.01")
    exact = star_jobs.build_songplays_fact(spark, data_dir).where("song_id is not null")
    loose = jobs.normalized_catalog_match(spark, data_dir)
    assert exact.exceptAll(loose).count() == 0


def test_plays_of_a_busy_listener_are_dealt_to_several_tasks(spark):
    # One listener with plays at many times, made up for this test.
    plays = spark.range(1000).selectExpr("7L AS user_id", "id AS ts", "'NextSong' AS page")
    cancels = spark.createDataFrame([(7, 900)], "user_id long, cancel_ts long")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = listening.plays_until(plays, cancels).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in found) == 900
    assert len(found) > 3 and max(r["count"] for r in found) < 450
