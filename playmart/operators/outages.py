"""Hours in which far fewer or far more songs were played than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import event_time
from playmart.operators import star

HOUR_MS = 3_600_000
WEEK_HOURS = 168


def unusual_play_hours(app_log: DataFrame, factor: float = 5.0) -> DataFrame:
    """Hours whose plays are off the usual by more than ``factor`` times the spread: (hour, plays, usual, spread).

    An hour is compared with the same hour of other weeks: ``usual`` is their
    median and ``spread`` the median distance from it, at least 1 for the test.
    Hours without plays count as 0. Repeated log rows count once.
    """
    hour = F.floor(F.col("ts") / HOUR_MS)
    hourly = star.plays(app_log).distinct().groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("plays"))
    ends = hourly.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first IS NOT NULL")
    every = ends.select(F.explode(F.sequence("first", "last")).alias("hour"))
    counts = every.join(hourly, "hour", "left").select(
        "hour", F.coalesce("plays", F.lit(0)).alias("plays"), F.pmod("hour", F.lit(WEEK_HOURS)).alias("alike")
    )
    usual = counts.groupBy("alike").agg(F.median("plays").alias("usual"))
    counts = counts.join(usual, "alike").withColumn("off", F.abs(F.col("plays") - F.col("usual")))
    spread = counts.groupBy("alike").agg(F.median("off").alias("spread"))
    return (
        counts.join(spread, "alike")
        .where(F.col("off") > factor * F.greatest("spread", F.lit(1.0)))
        .select(event_time(F.col("hour") * HOUR_MS).alias("hour"), "plays", "usual", "spread")
    )


UNUSUAL_PLAY_HOURS_SQL = """
WITH h AS (
  SELECT ts // 3600000 AS hour, count(*) AS plays
  FROM (SELECT DISTINCT * FROM app_log WHERE page = 'NextSong') GROUP BY 1),
a AS (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM h),
c AS (SELECT hour, coalesce(plays, 0) AS plays, median(coalesce(plays, 0)) OVER (PARTITION BY hour % 168) AS usual
      FROM a LEFT JOIN h USING (hour)),
s AS (SELECT *, median(abs(plays - usual)) OVER (PARTITION BY hour % 168) AS spread FROM c)
SELECT make_timestamp(hour * 3600000000) AS hour, plays, usual, spread
FROM s WHERE abs(plays - usual) > 5 * greatest(spread, 1)
"""
