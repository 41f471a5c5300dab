"""Slowly changing dimensions: merges by key with an atomic table swap.

Plain Parquet has no MERGE, so a merge computes the new table from the old
one plus the changes, writes it as a fresh snapshot folder, and then points
the catalog table at that folder (``ALTER TABLE ... SET LOCATION``). Readers
see the old snapshot or the new one, never a half-written table. Older
snapshot folders are left for the storage's retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators import listening
from playmart.session import cut_lineage
from playmart.sources import raw_json


def replace_table(spark: SparkSession, table: str, df: DataFrame, snapshots_dir: str) -> None:
    """Write ``df`` as a new snapshot and atomically make it the contents of ``table``."""
    target = f"{snapshots_dir.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(target)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{target}'")


def new_song_records(song_files: DataFrame) -> DataFrame:
    """One song row per song_id from valid song files: the file whose path sorts last.

    Malformed files and files with unparsable numbers are skipped; records
    without a song_id are dropped.
    """
    parsed = raw_json.parse_song_files(song_files).where(
        F.col("_reason").isNull() & F.col("song_id").isNotNull()
    )
    cols = ["title", "artist_id", "year", "duration"]
    best = parsed.groupBy("song_id").agg(
        F.max(F.struct("file_path", *cols)).alias("_r")
    )
    return best.select("song_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def merge_song_dim(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Song dimension after replacing every song_id present in ``updates``.

    song_ids absent from the updates keep all their existing rows.
    """
    kept = existing.join(updates.select("song_id"), "song_id", "left_anti")
    return kept.unionByName(updates.select(*schemas.columns(schemas.DIM_SONGS))).distinct()


def upsert_song_dim(
    spark: SparkSession, table: str, song_files: DataFrame, snapshots_dir: str
) -> DataFrame:
    """Merge newly delivered song files into the stored song dimension ``table``."""
    current = spark.table(table).select(*schemas.columns(schemas.DIM_SONGS))
    # Materialise before swapping: the new snapshot is derived from the
    # table it replaces.
    merged = cut_lineage(merge_song_dim(current, new_song_records(song_files)))
    replace_table(spark, table, merged, snapshots_dir)
    return spark.table(table)


USER_LATEST_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level", "ts"]


def merge_user_dim_latest(stored: DataFrame, plays_batch: DataFrame) -> DataFrame:
    """Type-1 user dimension after a batch of plays: the later play wins per listener.

    The stored table keeps the winning play's ``ts`` so later batches can
    be compared; the pick is associative, so any split into batches gives
    the same table.
    """
    incoming = listening.latest_user_attributes(plays_batch)
    both = stored.select(*USER_LATEST_COLUMNS).unionByName(incoming.select(*USER_LATEST_COLUMNS))
    return listening.latest_user_attributes(both)


def upsert_user_dim_latest(
    spark: SparkSession, table: str, plays_batch: DataFrame, snapshots_dir: str
) -> DataFrame:
    """Merge one batch of plays into the stored type-1 user dimension ``table`` by user_id."""
    if spark.catalog.tableExists(table):
        stored = spark.table(table)
    else:
        stored = spark.createDataFrame(
            [], "user_id bigint, first_name string, last_name string, gender string, level string, ts bigint"
        )
    merged = cut_lineage(merge_user_dim_latest(stored, plays_batch))
    replace_table(spark, table, merged, snapshots_dir)
    return spark.table(table)
