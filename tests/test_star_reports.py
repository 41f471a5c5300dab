"""Star-schema builders and the standard reports against DuckDB statements."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, rows_of_duck, rows_of_spark
from inputs import MEDIUM, SMALL

from playmart.operators import reports, star
from playmart.plans import star_jobs

CASES = [
    (star_jobs.build_songplays_fact, star.SONGPLAYS_FACT_SQL),
    (star_jobs.build_user_dim, star.USER_DIM_SQL),
    (star_jobs.build_song_dim, star.SONG_DIM_SQL),
    (star_jobs.build_artist_dim, star.ARTIST_DIM_SQL),
    (star_jobs.build_time_dim, star.TIME_DIM_SQL),
    (star_jobs.total_songplays, reports.TOTAL_SONGPLAYS_SQL),
    (star_jobs.top_songs, reports.TOP_SONGS_SQL),
    (star_jobs.top_users, reports.TOP_USERS_SQL),
    (star_jobs.top_artists, reports.TOP_ARTISTS_SQL),
    (star_jobs.plays_by_hour, reports.PLAYS_BY_HOUR_SQL),
    (star_jobs.plays_by_weekday, reports.PLAYS_BY_WEEKDAY_SQL),
    (star_jobs.plays_by_level, reports.PLAYS_BY_LEVEL_SQL),
    (star_jobs.top_locations, reports.TOP_LOCATIONS_SQL),
    (star_jobs.top_artist_by_location, reports.TOP_ARTIST_BY_LOCATION_SQL),
    (star_jobs.top_artist_by_listener_location, reports.TOP_ARTIST_BY_LISTENER_LOCATION_SQL),
    (star_jobs.plays_by_weekday_and_hour, reports.PLAYS_BY_WEEKDAY_AND_HOUR_SQL),
    (star_jobs.plays_by_level_and_day, reports.PLAYS_BY_LEVEL_AND_DAY_SQL),
    (star_jobs.plays_by_release_year, reports.PLAYS_BY_RELEASE_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_small(spark, duck_small, job, sql):
    assert_same_rows(job(spark, SMALL), duck_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_medium(spark, duck_medium, job, sql):
    assert_same_rows(job(spark, MEDIUM), duck_medium, sql)


def test_independent_of_session_time_zone(spark, duck_small):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert_same_rows(star_jobs.build_time_dim(spark, SMALL), duck_small, star.TIME_DIM_SQL)
        assert_same_rows(
            star_jobs.build_songplays_fact(spark, SMALL), duck_small, star.SONGPLAYS_FACT_SQL
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ranked_reports_are_ordered(spark):
    for job, col in [
        (star_jobs.top_users, "play_count"),
        (star_jobs.top_artists, "play_count"),
        (star_jobs.plays_by_hour, "total_plays"),
        (star_jobs.top_locations, "play_count"),
    ]:
        counts = [r[col] for r in job(spark, SMALL).collect()]
        assert counts == sorted(counts, reverse=True)


def test_report_sums_equal_fact_rows(spark):
    total = star_jobs.total_songplays(spark, MEDIUM).first()[0]
    assert total > 0
    for job, col in [
        (star_jobs.plays_by_hour, "total_plays"),
        (star_jobs.plays_by_weekday, "total_plays"),
        (star_jobs.plays_by_level, "song_plays"),
        (star_jobs.top_locations, "play_count"),
        (star_jobs.plays_by_weekday_and_hour, "plays"),
    ]:
        assert sum(r[col] for r in job(spark, MEDIUM).collect()) == total


def test_songplay_ids_unique_and_rows_kept(spark, duck_small):
    ids = star_jobs.assign_songplay_ids(spark, SMALL)
    got = rows_of_spark(ids.drop("songplay_id"))
    assert got == rows_of_duck(duck_small, star.SONGPLAYS_FACT_SQL)
    values = [r[0] for r in ids.select("songplay_id").collect()]
    assert len(set(values)) == len(values) and min(values) >= 0


def test_songplay_ids_start_after_offset(spark):
    fact = star_jobs.build_songplays_fact(spark, SMALL)
    ids = [r[0] for r in star.assign_songplay_ids(fact, first_id=1000).select("songplay_id").collect()]
    assert min(ids) >= 1000 and len(set(ids)) == len(ids)


def test_plans_have_no_python_udf_or_cartesian(spark):
    for job, _ in CASES:
        plan = job(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_cluster_conf_sizes_partitions():
    from playmart.session import cluster_conf

    conf = cluster_conf(8000, input_bytes=100 << 40)
    assert int(conf["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_fact_scan_is_pruned_and_filtered(spark):
    plan = star_jobs.build_songplays_fact(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(page,NextSong)" in plan
    log_scan = [line for line in plan.splitlines() if "app_log.parquet" in line]
    assert log_scan and all("registration" not in line and "first_name" not in line for line in log_scan)
