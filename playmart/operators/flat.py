"""One wide row per song play, for tools that read a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.time import sunday_weekday
from playmart.operators import catalog, listening, star


def flat_songplays(app_log: DataFrame, song_catalog: DataFrame) -> DataFrame:
    """The song-play fact with calendar, listener, song and artist attributes.

    Every joined side has one row per id, so a play is never repeated: the
    listener's latest attributes, the artist's canonical name and place, and the
    newest variant of the song (then the longest, then the last title). Plays
    without a song or listener stay, with NULL attributes.
    """
    users = listening.latest_user_attributes(app_log).select("user_id", "first_name", "last_name", "gender")
    newest = F.max(F.struct("year", "duration", "title")).alias("newest")
    songs = star.build_song_dim(song_catalog).groupBy("song_id").agg(newest)
    artists = catalog.canonical_artist_dim(song_catalog).select(
        "artist_id", F.col("name").alias("artist_name"), F.col("location").alias("artist_location")
    )
    return (
        star.build_songplays_fact(app_log, song_catalog)
        .join(users, "user_id", "left")
        .join(songs, "song_id", "left")
        .join(artists, "artist_id", "left")
        .select(
            *schemas.FACT_KEY_COLUMNS,
            sunday_weekday("start_time").alias("weekday"),
            F.hour("start_time").alias("hour"),
            "first_name", "last_name", "gender",
            F.col("newest.title").alias("title"),
            F.col("newest.year").alias("release_year"),
            "artist_name", "artist_location",
        )
    )


FLAT_SONGPLAYS_SQL = f"""
WITH songs AS (
  SELECT song_id, title, year FROM song_catalog
  QUALIFY row_number() OVER (PARTITION BY song_id
    ORDER BY year DESC NULLS LAST, duration DESC NULLS LAST, title DESC NULLS LAST) = 1
)
SELECT f.*, CAST(dayofweek(f.start_time) AS INTEGER) AS weekday, CAST(hour(f.start_time) AS INTEGER) AS hour,
       u.first_name, u.last_name, u.gender, s.title, s.year AS release_year,
       a.name AS artist_name, a.location AS artist_location
FROM ({star.SONGPLAYS_FACT_SQL}) f
LEFT JOIN ({listening.LATEST_USER_ATTRIBUTES_SQL}) u ON f.user_id = u.user_id
LEFT JOIN songs s ON f.song_id = s.song_id
LEFT JOIN ({catalog.CANONICAL_ARTIST_DIM_SQL}) a ON f.artist_id = a.artist_id
"""
