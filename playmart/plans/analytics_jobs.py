"""Jobs for listener analytics, catalog profiling and data-quality audits.

Each job takes ``(spark, data_dir)``, reads the typed inputs lazily and
returns the operator's DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators import (
    catalog, charts, concurrency, flat, graph, lifecycle, listening, models, outages, quality, related, royalties, sketches, star,
)
from playmart.session import scratch_dir
from playmart.sources import layout, raw_json, tables


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.app_log(spark, data_dir)


def _cat(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.song_catalog(spark, data_dir)


def advert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.advert_exposure(_log(spark, data_dir))


def error_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.error_rate_by_hour(_log(spark, data_dir))


def page_actions_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.page_actions_by_level(_log(spark, data_dir))


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.daily_active_listeners(_log(spark, data_dir))


def listening_time_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.listening_time_by_user(_log(spark, data_dir))


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.plays_by_platform(_log(spark, data_dir))


def repeat_listens_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.repeat_listens_same_day(_log(spark, data_dir))


def top_songs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.top_songs_per_day(_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.session_summary(_log(spark, data_dir))


def sessions_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.sessions_by_inactivity(_log(spark, data_dir))


def level_changes_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.level_changes_by_user(_log(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.user_level_history(_log(spark, data_dir))


def cancelled_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.cancelled_listeners(_log(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.weekly_retention_cohorts(_log(spark, data_dir))


def song_transition_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.song_transition_pairs(_log(spark, data_dir))


def artist_catalog_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.artist_catalog_sizes(_cat(spark, data_dir))


def songs_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.songs_by_release_decade(_cat(spark, data_dir))


def artist_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.artist_geo_grid(_cat(spark, data_dir))


def catalog_duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_duplicate_key_audit(_cat(spark, data_dir))


def canonical_artist_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.canonical_artist_dim(_cat(spark, data_dir))


def event_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_log_quality_report(_log(spark, data_dir))


def catalog_match_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_match_rate_by_day(_log(spark, data_dir), _cat(spark, data_dir))


def unmatched_play_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_play_pairs(_log(spark, data_dir), _cat(spark, data_dir))


def normalized_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalized_catalog_match(_log(spark, data_dir), _cat(spark, data_dir))


def play_length_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.play_length_mismatch(_log(spark, data_dir), _cat(spark, data_dir))


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_daily_listeners(_log(spark, data_dir))


def approx_distinct_songs_per_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_songs_per_listener(_log(spark, data_dir))


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_play_length_quantiles(_log(spark, data_dir))


def approx_heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitter_songs(_log(spark, data_dir))


def sampled_plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sampled_plays_by_hour(_log(spark, data_dir))


def artist_coplay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.artist_coplay_rank(star.build_songplays_fact(_log(spark, data_dir), _cat(spark, data_dir)))


def artist_coplay_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.artist_coplay_components(
        star.build_songplays_fact(_log(spark, data_dir), _cat(spark, data_dir))
    )


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.cancellation_risk(_log(spark, data_dir))


def upgrade_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.upgrade_propensity(_log(spark, data_dir))


def listener_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.listener_taste_clusters(_log(spark, data_dir), _cat(spark, data_dir))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    log, cat = _log(spark, data_dir), _cat(spark, data_dir)
    return models.song_recommendations(star.build_songplays_fact(log, cat), star.build_song_dim(cat))


def listener_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.listener_region_rollup(_log(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrency.peak_concurrent_plays(_log(spark, data_dir))


def raw_log_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_json.key_drift(tables.log_lines(spark, data_dir))


def build_flat_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide song-play table and read it back."""
    out = scratch_dir(spark, "flat_songplays")
    flat.flat_songplays(_log(spark, data_dir), _cat(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def compact_upsert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the chart's upserts: the older half of the batches first, the later ones into the result."""
    upserts = tables.read_table(spark, data_dir, "chart_upserts").select(*charts.CHART_COLUMNS)
    middle = upserts.agg(F.floor((F.min("batch_id") + F.max("batch_id")) / 2)).first()[0]
    older = F.col("batch_id") <= F.lit(middle)
    out = scratch_dir(spark, "chart")
    charts.newest_upserts(upserts.where(older)).write.parquet(f"{out}/first")
    folded = spark.read.parquet(f"{out}/first").unionByName(upserts.where(~older))
    charts.newest_upserts(folded).write.parquet(f"{out}/second")
    return spark.read.parquet(f"{out}/second")


def artist_royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return royalties.artist_royalty_shares(_log(spark, data_dir), _cat(spark, data_dir))


def page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.page_funnel(_log(spark, data_dir))


def cancellation_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.cancellation_survival(_log(spark, data_dir))


def unusual_play_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return outages.unusual_play_hours(_log(spark, data_dir))


def plays_by_chart_place(spark: SparkSession, data_dir: str) -> DataFrame:
    upserts = tables.read_table(spark, data_dir, "chart_upserts").select(*charts.CHART_COLUMNS)
    return charts.plays_by_chart_place(_log(spark, data_dir), upserts)


def lookup_layout_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the event log for lookups by listener and by time, and read it back."""
    return layout.write_lookup_layout(_log(spark, data_dir), scratch_dir(spark, "lookup_log"))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return related.related_artists(star.build_songplays_fact(_log(spark, data_dir), _cat(spark, data_dir)))
