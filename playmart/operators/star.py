"""Star-schema transforms: the song-play fact and the four dimensions.

Every builder is a pure DataFrame -> DataFrame function with bag semantics
made explicit by ``distinct()`` over the whole output row (NULLs compare
equal). Dimension keys are therefore *not* unique: a listener seen as both
free and paid, or an artist id with several names or places, keeps one row
per combination, and joins from the fact count a play once per dimension
row. The reports reproduce that on purpose.

The SQL constants beside each builder state the same result for DuckDB over
views named ``app_log`` and ``song_catalog``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.time import calendar_parts, start_time
from playmart.session import bring_copies_together

PLAY_PAGE = "NextSong"


def plays(app_log: DataFrame) -> DataFrame:
    """App events that are song plays (``page`` exactly 'NextSong')."""
    return app_log.where(F.col("page") == PLAY_PAGE)


def catalog_lookup(song_catalog: DataFrame) -> DataFrame:
    """Distinct (title, artist_name) -> (song_id, artist_id) pairs of the catalog.

    Repeated catalog rows would only be collapsed again by the fact's
    ``distinct``; dropping them before the join keeps the join's fan-out
    and shuffle small.
    """
    return song_catalog.select("title", "artist_name", "song_id", "artist_id").distinct()


def build_songplays_fact(app_log: DataFrame, song_catalog: DataFrame) -> DataFrame:
    """Distinct song-play facts with song and artist ids looked up in the catalog.

    A play pairs with every catalog row whose title equals its song and
    whose artist_name equals its artist exactly (case, white space and
    Unicode form count; NULL matches nothing). Unpaired plays keep NULL ids.
    start_time is truncated to the whole second before the dedup.
    """
    p = plays(app_log).select(
        start_time("ts").alias("start_time"),
        "user_id", "level", "session_id", "location", "user_agent", "song", "artist",
    )
    lookup = catalog_lookup(song_catalog)
    joined = p.join(
        lookup,
        (p["song"] == lookup["title"]) & (p["artist"] == lookup["artist_name"]),
        "left",
    )
    return bring_copies_together(joined.select(*schemas.FACT_KEY_COLUMNS)).distinct()


SONGPLAYS_FACT_SQL = """
SELECT DISTINCT
  make_timestamp((p.ts // 1000) * 1000000) AS start_time,
  p.user_id, p.level, s.song_id, s.artist_id, p.session_id, p.location, p.user_agent
FROM app_log p
LEFT JOIN song_catalog s ON p.song = s.title AND p.artist = s.artist_name
WHERE p.page = 'NextSong'
"""


def build_user_dim(app_log: DataFrame) -> DataFrame:
    """Distinct listener attribute combinations seen on plays with a user id."""
    return (
        plays(app_log)
        .where(F.col("user_id").isNotNull())
        .select("user_id", "first_name", "last_name", "gender", "level")
        .distinct()
    )


USER_DIM_SQL = """
SELECT DISTINCT user_id, first_name, last_name, gender, level
FROM app_log WHERE page = 'NextSong' AND user_id IS NOT NULL
"""


def build_song_dim(song_catalog: DataFrame) -> DataFrame:
    """Distinct songs of the catalog, played or not; variants of a song_id stay apart."""
    return song_catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()


SONG_DIM_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
"""


def build_artist_dim(song_catalog: DataFrame) -> DataFrame:
    """Distinct artist attribute combinations, renamed to the dimension's columns."""
    return song_catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


ARTIST_DIM_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""


def time_dim_from_start_times(start_times: DataFrame) -> DataFrame:
    """Calendar parts of distinct ``start_time`` values (dedup first, then derive)."""
    return start_times.select("start_time").distinct().select(
        "start_time", *[c.alias(n) for n, c in calendar_parts("start_time").items()]
    )


def build_time_dim(app_log: DataFrame) -> DataFrame:
    """One row per whole second in which a play began, with its calendar parts.

    week is the ISO-8601 week while year stays the calendar year, and
    weekday counts from 0 = Sunday.
    """
    return time_dim_from_start_times(
        plays(app_log).select(start_time("ts").alias("start_time"))
    )


TIME_DIM_SQL = """
SELECT start_time,
  CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
  CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time
      FROM app_log WHERE page = 'NextSong')
"""

#: Ids are dealt to the tasks of a write in turn; no Spark stage has this many.
_TASKS = 1 << 20


def assign_songplay_ids(fact: DataFrame, first_id: int = 0) -> DataFrame:
    """Give every fact row a unique surrogate id of at least ``first_id``.

    The n-th row of a task takes the n-th number of that task, so rows are
    numbered while they are written, without a pass of their own. A retried task
    reuses its numbers. Ids leave gaps, and another evaluation may deal them
    anew: write the result, then read the ids from there.
    """
    at = F.monotonically_increasing_id()
    task, place = F.shiftright(at, 33), at.bitwiseAND((1 << 33) - 1)
    number = F.when(task < _TASKS, F.lit(first_id).cast("bigint") + place * _TASKS + task).otherwise(
        F.raise_error("too many tasks to number song plays").cast("bigint")
    )
    return fact.select(number.alias("songplay_id"), *schemas.FACT_KEY_COLUMNS)
