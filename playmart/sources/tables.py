"""Readers for the typed input tables.

Each input is one Parquet dataset ``<data_dir>/<name>.parquet``. Reads are
lazy: Catalyst prunes the columns each job uses and pushes its filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed app event log (one row per event, repeats included)."""
    return read_table(spark, data_dir, "app_log").select(*schemas.columns(schemas.EVENT_LOG))


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed song catalog (one row per song with its artist)."""
    return read_table(spark, data_dir, "song_catalog").select(
        *schemas.columns(schemas.SONG_CATALOG)
    )


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event-log JSON lines with their file and 1-based line number."""
    return read_table(spark, data_dir, "log_json").select("file_path", "line_no", "line")


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song files, one JSON object per file."""
    return read_table(spark, data_dir, "song_json").select("file_path", "line")
