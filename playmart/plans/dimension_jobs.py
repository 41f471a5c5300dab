"""Registered jobs for dimension maintenance and raw-log audits over one input folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.time import utc_day
from playmart.operators import star
from playmart.plans import scd
from playmart.session import scratch_dir
from playmart.sources import raw_json, tables


def _table_name(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh database for one job run, and the qualified table name in it."""
    root = scratch_dir(spark, name)
    db = f"playmart_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{root}/db'")
    return f"`{db}`.`{name}`", f"{root}/snapshots"


def upsert_song_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song dimension of the catalog, then merged with the delivered song files."""
    table, snapshots = _table_name(spark, "dim_songs")
    scd.replace_table(spark, table, star.build_song_dim(tables.song_catalog(spark, data_dir)), snapshots)
    merged = scd.upsert_song_dim(spark, table, tables.song_files(spark, data_dir), snapshots)
    return merged.select(*schemas.columns(schemas.DIM_SONGS))


def upsert_user_dim_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-1 user dimension built by merging the plays one calendar month at a time."""
    table, snapshots = _table_name(spark, "dim_users_latest")
    plays = star.plays(tables.app_log(spark, data_dir)).where(F.col("user_id").isNotNull())
    months = [
        r[0]
        for r in plays.select(F.date_trunc("month", utc_day("ts")).alias("m")).distinct().orderBy("m").collect()
    ]
    for month in months:
        batch = plays.where(F.date_trunc("month", utc_day("ts")) == F.lit(month))
        scd.upsert_user_dim_latest(spark, table, batch, snapshots)
    return spark.table(table).select(*schemas.columns(schemas.DIM_USERS))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness in days of raw log lines against the day of the file they arrived in."""
    return raw_json.late_arrival_report(tables.log_lines(spark, data_dir))
