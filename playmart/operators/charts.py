"""The upsert log of a play chart, folded to one row per song.

A streaming job writes the chart as upserts, one folder per micro-batch.
Readers want the newest row of each key without scanning every batch. The same
log tells the place that a song held at any moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators import star

CHART_COLUMNS = ["song", "artist", "batch_id", "plays", "ts", "location"]


def newest_upserts(upserts: DataFrame) -> DataFrame:
    """One row per (song, artist): the whole row of its greatest ``batch_id``.

    Only the batch decides, never ``plays`` or ``ts``, and a NULL location
    stays NULL. The result has the columns of the log, so it can be folded
    again together with later batches, or with older ones that came late.
    """
    row = F.struct("batch_id", "plays", "ts", "location")
    return (
        upserts.groupBy("song", "artist")
        .agg(F.max(row).alias("newest"))
        .select("song", "artist", "newest.*")
        .select(*CHART_COLUMNS)
    )


COMPACT_UPSERT_LOG_SQL = """
SELECT song, artist, batch_id, plays, ts, location FROM chart_upserts
QUALIFY row_number() OVER (PARTITION BY song, artist ORDER BY batch_id DESC) = 1
"""


HOUR_MS = 3_600_000


def _spells(upserts: DataFrame) -> DataFrame:
    """When each song had which count: (song, artist, plays, since, until), ``until`` NULL for the newest.

    A batch counts from the latest ``ts`` among its rows, and gives way to any
    later batch of the song that does, even if that one counted earlier.
    """
    took_effect = upserts.groupBy("batch_id").agg(F.max("ts").alias("since"))
    rows = upserts.select("song", "artist", "batch_id", "plays").dropDuplicates(["song", "artist", "batch_id"])
    later = Window.partitionBy("song", "artist").orderBy(F.col("batch_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    spells = rows.join(took_effect, "batch_id").withColumn("until", F.min("since").over(later))
    return spells.where("until IS NULL OR since < until").select("song", "artist", "plays", "since", "until")


def plays_by_chart_place(app_log: DataFrame, upserts: DataFrame) -> DataFrame:
    """Plays and listeners by the chart place that the song held at the moment of the play.

    A song's place is one more than the number of songs with a greater count;
    plays of songs off the chart have a NULL place. The chart is never written
    out for every moment: songs are counted by their count, only changes of these
    numbers are kept, and plays are first added up per song and chart.
    """
    spells = _spells(upserts)
    # One row per state of the chart; a batch makes at most one.
    order = Window.orderBy("since")
    states = spells.select("since").distinct().select(
        "since", F.lead("since").over(order).alias("until"), F.row_number().over(order).alias("state")
    )
    begins = states.select("since", F.col("state").alias("first"))
    ends = states.select(F.col("since").alias("until"), F.col("state").alias("end"))
    last = states.agg((F.max("state") + 1).alias("after"))
    numbered = spells.join(begins, "since").join(ends, "until", "left").crossJoin(F.broadcast(last))
    numbered = numbered.select("song", "artist", F.col("plays").alias("count"), "first", F.coalesce("end", "after").alias("end"), "after")

    # Songs per count and state, from the changes of each count, then songs with a greater count.
    moves = F.create_map("first", F.lit(1), "end", F.lit(-1))
    changes = numbered.select("count", "after", F.explode(moves).alias("state", "songs"))
    changes = changes.groupBy("count", "after", "state").agg(F.sum("songs").alias("songs"))
    by_state = Window.partitionBy("count").orderBy("state")
    held = changes.select(
        "count", "state", F.sum("songs").over(by_state).alias("songs"), F.coalesce(F.lead("state").over(by_state), "after").alias("next")
    ).where("songs > 0")
    held = held.select("count", "songs", F.explode(F.expr("sequence(state, next - 1)")).alias("state"))
    greater = Window.partitionBy("state").orderBy(F.col("count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    places = held.select("state", "count", (F.coalesce(F.sum("songs").over(greater), F.lit(0)) + 1).alias("place"))

    # The state at a play is found among those of its hour.
    plays = star.plays(app_log).distinct().select("song", "artist", "user_id", "ts", F.expr(f"ts div {HOUR_MS}").alias("hour"))
    newest = F.greatest(plays.agg(F.max("hour")).scalar(), F.expr(f"since div {HOUR_MS}"))
    until = F.coalesce(F.expr(f"(until - 1) div {HOUR_MS}"), newest)
    hours = states.select("since", "until", "state", F.explode(F.sequence(F.expr(f"since div {HOUR_MS}"), until)).alias("of_hour"))
    during = (plays["hour"] == hours["of_hour"]) & (plays["ts"] >= hours["since"]) & (hours["until"].isNull() | (plays["ts"] < hours["until"]))
    played = plays.join(hours, during, "left").groupBy("song", "artist", "user_id", "state").agg(F.count(F.lit(1)).alias("plays"))

    same = (
        (played["song"] == numbered["song"]) & (played["artist"] == numbered["artist"])
        & (played["state"] >= numbered["first"]) & (played["state"] < numbered["end"])
    )
    counted = played.join(numbered, same, "left").select("user_id", "state", "count", played["plays"].alias("plays"))
    placed = counted.join(places, ["state", "count"], "left").groupBy("place", "user_id").agg(F.sum("plays").alias("plays"))
    return placed.groupBy("place").agg(F.sum("plays").alias("plays"), F.count("user_id").alias("listeners"))


PLAYS_BY_CHART_PLACE_SQL = """
WITH b AS (SELECT batch_id, max(ts) AS since FROM chart_upserts GROUP BY 1),
u AS (SELECT DISTINCT song, artist, batch_id, plays FROM chart_upserts),
t AS (SELECT DISTINCT since FROM b),
chart AS (
  SELECT t.since, song, artist, rank() OVER (PARTITION BY t.since ORDER BY plays DESC) AS place FROM (
    SELECT t.since, song, artist, arg_max(plays, u.batch_id) AS plays
    FROM t JOIN b ON b.since <= t.since JOIN u USING (batch_id) GROUP BY ALL) t),
p AS (SELECT DISTINCT * FROM app_log WHERE page = 'NextSong'),
s AS (SELECT p.*, t.since FROM p ASOF LEFT JOIN t ON p.ts >= t.since)
SELECT place, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM s LEFT JOIN chart USING (since, song, artist) GROUP BY 1
"""
