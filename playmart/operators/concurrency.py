"""How many songs play at the same moment, from the begin and end of each play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.time import MS_PER_DAY, event_time
from playmart.operators.star import plays

MS_PER_MINUTE = 60_000


def peak_concurrent_plays(app_log: DataFrame) -> DataFrame:
    """Per UTC day, the greatest number of plays running at one instant, and the first such instant.

    A play runs from ``ts`` until ``ts`` plus its length, its end excluded, and
    may run past midnight. Repeated log rows are one play; a play without a
    finite length above 0 does not count.

    Changes are summed per instant, then counted up within each minute. What
    runs when a minute begins comes from sums per minute and per day, so no
    task has to go through a whole day of plays.
    """
    length = F.col("length")
    begin, end = F.col("ts").cast("double"), F.col("ts") + 1000 * length
    played = plays(app_log).where((length > 0) & (length < float("inf"))).distinct()
    first_day = F.floor(begin / MS_PER_DAY)
    last_day = F.ceil(end / MS_PER_DAY) - 1
    midnights = F.when(last_day > first_day, F.sequence(first_day + 1, last_day))
    # A play that is still running at midnight makes that instant count for the new day.
    carried = F.transform(
        F.coalesce(midnights, F.array().cast("array<bigint>")),
        lambda d: F.struct((d * MS_PER_DAY).cast("double").alias("at"), F.lit(0).alias("change")),
    )
    own = F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("change")),
        F.struct(end.alias("at"), F.lit(-1).alias("change")),
    )
    changes = (
        played.select(F.inline(F.concat(own, carried)))
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", F.floor(F.col("at") / MS_PER_MINUTE))
    )

    earlier = (Window.unboundedPreceding, -1)
    day = F.floor(F.col("minute") * MS_PER_MINUTE / MS_PER_DAY)
    minutes = changes.groupBy("minute").agg(F.sum("change").alias("change")).withColumn("day", day)
    # One row per day, however many plays there are.
    days = minutes.groupBy("day").agg(F.sum("change").alias("change")).select(
        "day", F.coalesce(F.sum("change").over(Window.orderBy("day").rowsBetween(*earlier)), F.lit(0)).alias("at_midnight")
    )
    since_midnight = F.sum("change").over(Window.partitionBy("day").orderBy("minute").rowsBetween(*earlier))
    running_before = minutes.select("day", "minute", F.coalesce(since_midnight, F.lit(0)).alias("since")).join(
        days, "day"
    ).select("day", "minute", (F.col("at_midnight") + F.col("since")).alias("before"))

    in_minute = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    best = (
        changes.withColumn("in_minute", in_minute)
        .join(running_before, "minute")
        .groupBy("day")
        .agg(F.max(F.struct((F.col("before") + F.col("in_minute")).alias("peak"), (-F.col("at")).alias("sooner"))).alias("best"))
    )
    return best.where("best.peak > 0").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("best.peak").alias("peak"),
        event_time((-F.col("best.sooner")).cast("bigint")).alias("peak_at"),
    )


PEAK_CONCURRENT_PLAYS_SQL = """
WITH spans AS (
  SELECT CAST(ts AS DOUBLE) AS a, ts + 1000 * length AS b
  FROM (SELECT DISTINCT * FROM app_log WHERE page = 'NextSong' AND length > 0 AND isfinite(length))
), changes AS (
  SELECT a AS instant, 1 AS change FROM spans
  UNION ALL SELECT b, -1 FROM spans
  UNION ALL
  SELECT d * 86400000.0, 0
  FROM (SELECT unnest(range(CAST(floor(a / 86400000) AS BIGINT) + 1, CAST(ceil(b / 86400000) AS BIGINT))) AS d FROM spans)
), running AS (
  SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS n FROM changes GROUP BY instant
)
SELECT CAST(make_timestamp(CAST(instant AS BIGINT) * 1000) AS DATE) AS day, CAST(n AS BIGINT) AS peak,
       make_timestamp(CAST(instant AS BIGINT) * 1000) AS peak_at
FROM running WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY floor(instant / 86400000) ORDER BY n DESC, instant) = 1
"""
