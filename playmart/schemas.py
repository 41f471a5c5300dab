"""Schemas of the raw inputs, the staging tables and the star schema.

Column order is the declared order of each table; writers always select by
name before writing so that a caller's column order never matters.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(ddl: str) -> T.StructType:
    """Flat nullable struct from "name type, ..." (usable before a session exists)."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Typed event log: one row per app event (also the staging_events layout).
EVENT_LOG_DDL = (
    "artist string, auth string, first_name string, gender string, "
    "item_in_session int, last_name string, length double, level string, "
    "location string, method string, page string, registration double, "
    "session_id bigint, song string, status int, ts bigint, user_agent string, "
    "user_id bigint"
)
EVENT_LOG = _struct(EVENT_LOG_DDL)

# Typed song catalog: one row per song with its artist (staging_songs layout).
SONG_CATALOG_DDL = (
    "num_songs int, artist_id string, artist_latitude double, "
    "artist_longitude double, artist_location string, artist_name string, "
    "song_id string, title string, duration double, year int"
)
SONG_CATALOG = _struct(SONG_CATALOG_DDL)

# Raw JSON lines of the event log and raw song files.
LOG_LINES = _struct("file_path string, line_no bigint, line string")
SONG_FILES = _struct("file_path string, line string")

FACT_KEY_COLUMNS = [
    "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
    "location", "user_agent",
]
SONGPLAYS_DDL = (
    "start_time timestamp_ntz, user_id bigint, level string, song_id string, "
    "artist_id string, session_id bigint, location string, user_agent string"
)
SONGPLAYS = _struct(SONGPLAYS_DDL)
FACT_SONGPLAYS = _struct("songplay_id bigint, " + SONGPLAYS_DDL)

DIM_USERS = _struct(
    "user_id bigint, first_name string, last_name string, gender string, level string"
)
DIM_SONGS = _struct(
    "song_id string, title string, artist_id string, year int, duration double"
)
DIM_ARTISTS = _struct(
    "artist_id string, name string, location string, latitude double, longitude double"
)
DIM_TIME = _struct(
    "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int"
)

LINE_QUARANTINE = _struct("file_path string, line_no bigint, line string, reason string")
FILE_QUARANTINE = _struct("file_path string, line string, reason string")

# The seven warehouse tables, in load order.
WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "staging_events": EVENT_LOG,
    "staging_songs": SONG_CATALOG,
    "fact_songplays": FACT_SONGPLAYS,
    "dim_users": DIM_USERS,
    "dim_songs": DIM_SONGS,
    "dim_artists": DIM_ARTISTS,
    "dim_time": DIM_TIME,
}

# Raw records set aside by the quarantining loaders, with the reason.
QUARANTINE_TABLES: dict[str, T.StructType] = {
    "quarantine_event_lines": LINE_QUARANTINE,
    "quarantine_song_files": FILE_QUARANTINE,
}

ROW_COUNTS = _struct("table_name string, row_count bigint")


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
