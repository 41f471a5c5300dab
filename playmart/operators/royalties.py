"""Shares of subscriptions that artists earn, split by what each listener played.

A paying listener's monthly subscription goes to the artists that this listener
played, so somebody who plays more does not pay out more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.time import utc_day
from playmart.operators import star


def artist_royalty_shares(app_log: DataFrame, song_catalog: DataFrame) -> DataFrame:
    """Per month and artist: plays, listeners and the subscriptions they earned.

    Each subscription is split evenly over the listener's distinct paid plays of
    the month. A play's part goes to the artists of the catalog rows it matches,
    evenly if there are several, and to a NULL artist if it matches none. Plays
    are counted per listener and song before anything is joined.
    """
    month = F.trunc(utc_day("ts"), "month")
    paid = star.plays(app_log).where((F.col("level") == "paid") & F.col("user_id").isNotNull()).distinct()
    played = paid.groupBy(month.alias("month"), "user_id", "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    part = F.col("plays") / F.sum("plays").over(Window.partitionBy("month", "user_id"))
    artists = (
        song_catalog.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist"))
        .agg(F.collect_set("artist_id").alias("artist_ids"))
    )
    earned = played.withColumn("part", part).join(artists, ["song", "artist"], "left")
    shares = earned.select(
        "month", "user_id", "plays",
        (F.col("part") / F.greatest(F.size(F.coalesce("artist_ids", F.array())), F.lit(1))).alias("part"),
        F.explode_outer("artist_ids").alias("artist_id"),
    )
    per_listener = shares.groupBy("month", "artist_id", "user_id").agg(F.sum("plays").alias("plays"), F.sum("part").alias("part"))
    return per_listener.groupBy("month", "artist_id").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum("part").alias("subscriptions")
    )


ARTIST_ROYALTY_SHARES_SQL = """
WITH p AS (
  SELECT row_number() OVER () AS play, date_trunc('month', make_timestamp(ts * 1000))::DATE AS month, user_id, song, artist
  FROM (SELECT DISTINCT * FROM app_log WHERE page = 'NextSong' AND level = 'paid' AND user_id IS NOT NULL)),
w AS (SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY month, user_id) AS part FROM p),
c AS (SELECT DISTINCT title, artist_name, artist_id FROM song_catalog),
s AS (
  SELECT w.*, c.artist_id, part / count(*) OVER (PARTITION BY play) AS share
  FROM w LEFT JOIN c ON w.song = c.title AND w.artist = c.artist_name)
SELECT month, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, sum(share) AS subscriptions
FROM s GROUP BY month, artist_id
"""
