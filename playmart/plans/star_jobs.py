"""Jobs over the typed inputs: build the star schema and answer the reports.

Each job takes ``(spark, data_dir)``, reads ``app_log`` and ``song_catalog``
from ``data_dir`` and returns a lazy DataFrame. Nothing is written; the
warehouse jobs in ``playmart.plans.warehouse`` store the same frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators import reports, star
from playmart.sources import tables


class StarInputs:
    """The fact and dimensions derived lazily from one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.app_log = tables.app_log(spark, data_dir)
        self.song_catalog = tables.song_catalog(spark, data_dir)

    @property
    def fact(self) -> DataFrame:
        return star.build_songplays_fact(self.app_log, self.song_catalog)

    @property
    def dim_users(self) -> DataFrame:
        return star.build_user_dim(self.app_log)

    @property
    def dim_songs(self) -> DataFrame:
        return star.build_song_dim(self.song_catalog)

    @property
    def dim_artists(self) -> DataFrame:
        return star.build_artist_dim(self.song_catalog)

    @property
    def dim_time(self) -> DataFrame:
        return star.build_time_dim(self.app_log)


def build_songplays_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarInputs(spark, data_dir).fact


def build_user_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarInputs(spark, data_dir).dim_users


def build_song_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarInputs(spark, data_dir).dim_songs


def build_artist_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarInputs(spark, data_dir).dim_artists


def build_time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarInputs(spark, data_dir).dim_time


def assign_songplay_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.assign_songplay_ids(StarInputs(spark, data_dir).fact)


def total_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_songplays(StarInputs(spark, data_dir).fact)


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    return reports.top_songs(s.fact, s.dim_songs)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    return reports.top_users(s.fact, s.dim_users)


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    return reports.top_artists(s.fact, s.dim_artists)


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    return reports.plays_by_hour(s.fact, s.dim_time)


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    return reports.plays_by_weekday(s.fact, s.dim_time)


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_level(StarInputs(spark, data_dir).fact)


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_locations(StarInputs(spark, data_dir).fact)


def top_artist_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    return reports.top_artist_by_location(s.fact, s.dim_artists)


def top_artist_by_listener_location(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    return reports.top_artist_by_listener_location(s.fact, s.dim_artists)


def plays_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_weekday_and_hour(StarInputs(spark, data_dir).fact)


def plays_by_level_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_level_and_day(StarInputs(spark, data_dir).fact)


def plays_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    return reports.plays_by_release_year(s.fact, s.dim_songs)
