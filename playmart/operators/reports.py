"""The standard reports over the star schema.

Each report takes the fact and the dimensions as DataFrames, so it runs the
same over freshly built frames or stored warehouse tables.

Joins to a dimension keep the warehouse's bag semantics: a fact row counts
once per matching dimension row (repeated dimension keys inflate counts, as
the original reports did). To keep the big side of every join small, the
fact is first counted per join key (partial aggregation happens map-side),
the dimension is counted per (key, group) and the two counts are
multiplied. That equals counting joined rows, so the semantics hold while
only one row per key crosses the shuffle.

Ranked reports order by the count descending and break ties by the group
columns ascending with NULLs last, one of the orders the definition allows,
so that results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import calendar_parts

from playmart.operators.star import (
    ARTIST_DIM_SQL,
    SONG_DIM_SQL,
    SONGPLAYS_FACT_SQL,
    TIME_DIM_SQL,
    USER_DIM_SQL,
)


def _joined_counts(
    fact: DataFrame, dim: DataFrame, key: str, groups: list[str], out: str
) -> DataFrame:
    """Count fact x dim rows joined on ``key`` per ``groups`` of the dimension."""
    f = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_f"))
    d = dim.where(F.col(key).isNotNull()).groupBy(key, *[g for g in groups if g != key]).agg(
        F.count(F.lit(1)).alias("_d")
    )
    return (
        f.join(d, key)
        .groupBy(*groups)
        .agg(F.sum(F.col("_f") * F.col("_d")).alias(out))
    )


def _ranked(df: DataFrame, count_col: str, keys: list[str]) -> DataFrame:
    return df.orderBy(F.col(count_col).desc(), *[F.col(k).asc_nulls_last() for k in keys])


def total_songplays(fact: DataFrame) -> DataFrame:
    """Number of fact rows; always exactly one row (0 on an empty fact)."""
    return fact.agg(F.count(F.lit(1)).alias("total_songplays"))


def top_songs(fact: DataFrame, dim_songs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played titles; songs sharing a title count together."""
    counts = _joined_counts(fact, dim_songs, "song_id", ["title"], "play_count")
    return _ranked(counts, "play_count", ["title"]).limit(n)


def top_users(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Plays per (user_id, first_name, last_name), every listener, ranked."""
    keys = ["user_id", "first_name", "last_name"]
    counts = _joined_counts(fact, dim_users, "user_id", keys, "play_count")
    return _ranked(counts, "play_count", keys)


def top_artists(fact: DataFrame, dim_artists: DataFrame) -> DataFrame:
    """Plays per artist name of the dimension, every name, ranked."""
    counts = _joined_counts(fact, dim_artists, "artist_id", ["name"], "play_count")
    return _ranked(counts.withColumnRenamed("name", "artist_name"), "play_count", ["artist_name"])


def _by_time_part(fact: DataFrame, dim_time: DataFrame, part: str) -> DataFrame:
    counts = _joined_counts(fact, dim_time, "start_time", [part], "total_plays")
    return _ranked(counts, "total_plays", [part])


def plays_by_hour(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Plays per UTC hour of day via the time dimension; empty hours absent."""
    return _by_time_part(fact, dim_time, "hour")


def plays_by_weekday(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Plays per weekday (0 = Sunday) via the time dimension; empty days absent."""
    return _by_time_part(fact, dim_time, "weekday")


def plays_by_level(fact: DataFrame) -> DataFrame:
    """Plays by the level recorded on the play (not the listener's current level)."""
    counts = fact.groupBy("level").agg(F.count(F.lit(1)).alias("song_plays"))
    return _ranked(counts, "song_plays", ["level"])


def top_locations(fact: DataFrame) -> DataFrame:
    """Plays per listener location text as logged; NULL is one group."""
    counts = fact.groupBy("location").agg(F.count(F.lit(1)).alias("play_count"))
    return _ranked(counts, "play_count", ["location"])


def _location_name_counts(
    fact: DataFrame, dim_artists: DataFrame, location_from_fact: bool
) -> DataFrame:
    """Joined fact x artist-dimension rows counted per (location, name)."""
    if location_from_fact:
        f = (
            fact.where(F.col("artist_id").isNotNull())
            .groupBy("artist_id", "location")
            .agg(F.count(F.lit(1)).alias("_f"))
        )
        d = dim_artists.groupBy("artist_id", "name").agg(F.count(F.lit(1)).alias("_d"))
    else:
        f = (
            fact.where(F.col("artist_id").isNotNull())
            .groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("_f"))
        )
        d = dim_artists.groupBy("artist_id", "location", "name").agg(
            F.count(F.lit(1)).alias("_d")
        )
    return (
        f.join(d, "artist_id")
        .groupBy("location", F.col("name").alias("artist_name"))
        .agg(F.sum(F.col("_f") * F.col("_d")).alias("play_count"))
    )


def top_artist_by_location(fact: DataFrame, dim_artists: DataFrame) -> DataFrame:
    """One winning artist name per *artist* location (from the dimension), rk = 1.

    Ties on the top count go to the smallest name (NULLs last). The winner
    is picked with a min over a struct, a plain aggregate with map-side
    partial results, so a location with very many names never lands whole
    on one task.
    """
    counts = _location_name_counts(fact, dim_artists, location_from_fact=False)
    best = counts.groupBy("location").agg(
        F.min(
            F.struct(
                (-F.col("play_count")).alias("neg"),
                F.col("artist_name").isNull().alias("null_name"),
                F.col("artist_name").alias("name"),
            )
        ).alias("w")
    )
    return best.select(
        "location",
        F.col("w.name").alias("artist_name"),
        (-F.col("w.neg")).alias("play_count"),
        F.lit(1).alias("rk"),
    )


def top_artist_by_listener_location(fact: DataFrame, dim_artists: DataFrame) -> DataFrame:
    """For each *listener* location, every artist name with the top count (ties kept)."""
    counts = _location_name_counts(fact, dim_artists, location_from_fact=True)
    # Null-safe join back to the per-location maximum keeps the NULL location.
    top = counts.groupBy(F.col("location").alias("_loc")).agg(F.max("play_count").alias("_top"))
    return counts.join(
        top,
        F.col("location").eqNullSafe(F.col("_loc")) & (F.col("play_count") == F.col("_top")),
    ).select("location", "artist_name", "play_count")


def plays_by_weekday_and_hour(fact: DataFrame) -> DataFrame:
    """Plays per (weekday, hour) of the UTC start_time, for a weekly heat map."""
    parts = calendar_parts("start_time")
    return fact.groupBy(parts["weekday"].alias("weekday"), parts["hour"].alias("hour")).agg(
        F.count(F.lit(1)).alias("plays")
    )


def plays_by_level_and_day(fact: DataFrame) -> DataFrame:
    """Plays per (UTC date of start_time, level on the play)."""
    return fact.groupBy(F.to_date("start_time").alias("day"), "level").agg(
        F.count(F.lit(1)).alias("plays")
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count (0 for an empty table, never missing)."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = one if out is None else out.unionByName(one)
    return out


# DuckDB statements of the same reports, over the tables the builders derive.
_STAR_CTES = (
    f"WITH fact AS ({SONGPLAYS_FACT_SQL}), dim_users AS ({USER_DIM_SQL}), "
    f"dim_songs AS ({SONG_DIM_SQL}), dim_artists AS ({ARTIST_DIM_SQL}), "
    f"dim_time AS ({TIME_DIM_SQL}) "
)

TOTAL_SONGPLAYS_SQL = _STAR_CTES + "SELECT count(*) AS total_songplays FROM fact"

TOP_SONGS_SQL = _STAR_CTES + """
SELECT d.title, count(*) AS play_count FROM fact f JOIN dim_songs d ON f.song_id = d.song_id
GROUP BY d.title ORDER BY play_count DESC, d.title ASC NULLS LAST LIMIT 10
"""

TOP_USERS_SQL = _STAR_CTES + """
SELECT d.user_id, d.first_name, d.last_name, count(*) AS play_count
FROM fact f JOIN dim_users d ON f.user_id = d.user_id
GROUP BY d.user_id, d.first_name, d.last_name
"""

TOP_ARTISTS_SQL = _STAR_CTES + """
SELECT d.name AS artist_name, count(*) AS play_count
FROM fact f JOIN dim_artists d ON f.artist_id = d.artist_id GROUP BY d.name
"""

PLAYS_BY_HOUR_SQL = _STAR_CTES + """
SELECT t.hour, count(*) AS total_plays FROM fact f JOIN dim_time t ON f.start_time = t.start_time
GROUP BY t.hour
"""

PLAYS_BY_WEEKDAY_SQL = _STAR_CTES + """
SELECT t.weekday, count(*) AS total_plays FROM fact f JOIN dim_time t ON f.start_time = t.start_time
GROUP BY t.weekday
"""

PLAYS_BY_LEVEL_SQL = _STAR_CTES + "SELECT level, count(*) AS song_plays FROM fact GROUP BY level"

TOP_LOCATIONS_SQL = _STAR_CTES + "SELECT location, count(*) AS play_count FROM fact GROUP BY location"

TOP_ARTIST_BY_LOCATION_SQL = _STAR_CTES + """
SELECT location, artist_name, play_count, CAST(rk AS INTEGER) AS rk FROM (
  SELECT d.location, d.name AS artist_name, count(*) AS play_count,
         row_number() OVER (PARTITION BY d.location
                            ORDER BY count(*) DESC, d.name ASC NULLS LAST) AS rk
  FROM fact f JOIN dim_artists d ON f.artist_id = d.artist_id
  GROUP BY d.location, d.name) t
WHERE rk = 1
"""

TOP_ARTIST_BY_LISTENER_LOCATION_SQL = _STAR_CTES + """
SELECT location, artist_name, play_count FROM (
  SELECT f.location, d.name AS artist_name, count(*) AS play_count,
         max(count(*)) OVER (PARTITION BY f.location) AS top
  FROM fact f JOIN dim_artists d ON f.artist_id = d.artist_id
  GROUP BY f.location, d.name) t
WHERE play_count = top
"""

PLAYS_BY_WEEKDAY_AND_HOUR_SQL = _STAR_CTES + """
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS plays FROM fact GROUP BY 1, 2
"""

PLAYS_BY_LEVEL_AND_DAY_SQL = _STAR_CTES + """
SELECT CAST(start_time AS DATE) AS day, level, count(*) AS plays FROM fact GROUP BY 1, 2
"""


def plays_by_release_year(fact: DataFrame, dim_songs: DataFrame) -> DataFrame:
    """Joined fact x song-dimension rows per release year; year 0 (unknown) becomes NULL.

    Counts follow the same bag semantics as the title report: a song_id
    with two dimension variants counts each of its plays twice.
    """
    years = dim_songs.select(
        "song_id", F.when(F.col("year") > 0, F.col("year")).alias("release_year")
    )
    return _joined_counts(fact, years, "song_id", ["release_year"], "plays")


PLAYS_BY_RELEASE_YEAR_SQL = _STAR_CTES + """
SELECT CASE WHEN d.year > 0 THEN d.year END AS release_year, count(*) AS plays
FROM fact f JOIN dim_songs d ON f.song_id = d.song_id GROUP BY 1
"""
