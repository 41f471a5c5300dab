"""Data-quality operators: log dedup and validation, catalog match audits.

Plays that miss the catalog are what make the song and artist reports
thin; these operators measure that, and ``normalized_catalog_match``
offers a forgiving lookup. The Python text normaliser runs only on
distinct (song, artist) pairs and distinct catalog keys, never per play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.text import match_key
from playmart.functions.time import start_time, utc_day
from playmart.operators.star import PLAY_PAGE, plays
from playmart.session import bring_copies_together


def _one():
    return F.lit(1)


def dedupe_event_log(app_log: DataFrame) -> DataFrame:
    """Distinct log rows (NULLs equal) with ``copies``: how often each occurs."""
    cols = schemas.columns(schemas.EVENT_LOG)
    return bring_copies_together(app_log.select(*cols)).groupBy(*cols).agg(F.count(_one()).alias("copies"))


QUALITY_RULES = [
    "repeated_row",
    "logged_in_without_user",
    "play_without_song",
    "song_outside_play",
    "bad_level",
    "bad_status",
]


def event_log_quality_report(app_log: DataFrame) -> DataFrame:
    """Violations per rule, counting log rows with repeats; all six rules always present.

    One pass: rows are grouped to distinct rows with their copy count,
    then every rule is a weighted sum over them.
    """
    page, song = F.col("page"), F.col("song")
    rules = {
        "logged_in_without_user": (F.col("auth") == "Logged In") & F.col("user_id").isNull(),
        "play_without_song": (page == PLAY_PAGE)
        & (song.isNull() | F.col("artist").isNull() | F.col("length").isNull()),
        "song_outside_play": (page != PLAY_PAGE) & song.isNotNull(),
        "bad_level": F.col("level").isNull() | ~F.col("level").isin("free", "paid"),
        "bad_status": F.col("status").isNull() | ~F.col("status").between(100, 599),
    }
    grouped = dedupe_event_log(app_log)
    sums = grouped.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_row"),
        *[
            F.coalesce(F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("copies"))), F.lit(0))
            .alias(name)
            for name, cond in rules.items()
        ],
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in QUALITY_RULES)
    return sums.select(
        F.expr(f"stack({len(QUALITY_RULES)}, {stack}) as (rule, violations)")
    ).select("rule", F.col("violations").cast("bigint"))


def _catalog_keys(song_catalog: DataFrame) -> DataFrame:
    return song_catalog.select("title", "artist_name").distinct()


def with_catalog_match(app_log: DataFrame, song_catalog: DataFrame) -> DataFrame:
    """Plays with a boolean ``matched``: some catalog row has exactly this title and artist.

    The catalog side is its distinct keys, so each play meets at most one
    row and the join never multiplies plays.
    """
    keys = _catalog_keys(song_catalog).withColumn("_hit", F.lit(True))
    p = plays(app_log)
    joined = p.join(
        keys, (p["song"] == keys["title"]) & (p["artist"] == keys["artist_name"]), "left"
    )
    return joined.select(*p.columns, F.col("_hit").isNotNull().alias("matched"))


def catalog_match_rate_by_day(app_log: DataFrame, song_catalog: DataFrame) -> DataFrame:
    """Per UTC day: plays (repeats counted), plays matching the catalog exactly, and the share."""
    agg = with_catalog_match(app_log, song_catalog).groupBy(utc_day("ts").alias("day")).agg(
        F.count(_one()).alias("plays"),
        F.count(F.when(F.col("matched"), _one())).alias("matched"),
    )
    return agg.withColumn("match_rate", F.col("matched") / F.col("plays"))


def _normalized_catalog(song_catalog: DataFrame, with_ids: bool) -> DataFrame:
    cols = ["title", "artist_name"] + (["song_id", "artist_id"] if with_ids else [])
    distinct = song_catalog.select(*cols).distinct()
    return distinct.select(
        match_key("title").alias("_nt"), match_key("artist_name").alias("_na"), *cols[2:]
    ).distinct()


def unmatched_play_pairs(app_log: DataFrame, song_catalog: DataFrame) -> DataFrame:
    """(song, artist) pairs of plays missing the catalog, with plays and ``near_match``.

    near_match: a catalog row matches once both sides are NFC-normalised,
    stripped of outer white space and lower-cased; false for NULL parts.
    """
    pairs = (
        with_catalog_match(app_log, song_catalog)
        .where(~F.col("matched"))
        .groupBy("song", "artist")
        .agg(F.count(_one()).alias("plays"))
    )
    keyed = pairs.select("*", match_key("song").alias("_ns"), match_key("artist").alias("_nr"))
    near = _normalized_catalog(song_catalog, with_ids=False).withColumn("_hit", F.lit(True))
    joined = keyed.join(
        near, (keyed["_ns"] == near["_nt"]) & (keyed["_nr"] == near["_na"]), "left"
    )
    return joined.select(
        "song", "artist", "plays", F.col("_hit").isNotNull().alias("near_match")
    )


def normalized_catalog_match(app_log: DataFrame, song_catalog: DataFrame) -> DataFrame:
    """Song-play facts like the exact build, but with the forgiving catalog lookup.

    The normalised lookup is resolved once per distinct (song, artist) pair
    of the plays; plays then join that small pair table on exact text.
    """
    p = plays(app_log).select(
        start_time("ts").alias("start_time"),
        "user_id", "level", "session_id", "location", "user_agent", "song", "artist",
    ).distinct()
    pairs = p.select("song", "artist").distinct().where(
        F.col("song").isNotNull() & F.col("artist").isNotNull()
    )
    keyed = pairs.select("song", "artist", match_key("song").alias("_ns"), match_key("artist").alias("_nr"))
    cat = _normalized_catalog(song_catalog, with_ids=True)
    resolved = keyed.join(
        cat, (keyed["_ns"] == cat["_nt"]) & (keyed["_nr"] == cat["_na"])
    ).select(F.col("song").alias("_s"), F.col("artist").alias("_a"), "song_id", "artist_id")
    joined = p.join(
        resolved, (p["song"] == resolved["_s"]) & (p["artist"] == resolved["_a"]), "left"
    )
    return joined.select(*schemas.FACT_KEY_COLUMNS).distinct()


def play_length_mismatch(app_log: DataFrame, song_catalog: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Per song_id: matched (play, catalog row) pairs, pairs off by more than ``tolerance`` s.

    Distinct plays and distinct catalog rows are each counted per join
    key first, so the join carries one row per (title, artist, length) and
    per (title, artist, song_id, duration) instead of one per play.
    """
    p = (
        plays(app_log).distinct()
        .groupBy("song", "artist", "length").agg(F.count(_one()).alias("_p"))
    )
    c = (
        song_catalog.distinct()
        .groupBy("title", "artist_name", "song_id", "duration").agg(F.count(_one()).alias("_c"))
    )
    j = p.join(c, (p["song"] == c["title"]) & (p["artist"] == c["artist_name"]))
    diff = F.abs(F.col("length") - F.col("duration"))
    weight = F.col("_p") * F.col("_c")
    return j.groupBy("song_id").agg(
        F.sum(weight).alias("pairs"),
        F.coalesce(
            F.sum(F.when(F.col("length").isNull() | (diff > tolerance), weight)), F.lit(0)
        ).cast("bigint").alias("mismatched"),
        F.max(diff).alias("max_abs_diff"),
    )


# DuckDB statements of the same results, over views app_log and song_catalog.
DEDUPE_EVENT_LOG_SQL = """
SELECT artist, auth, first_name, gender, item_in_session, last_name, length, level, location,
  method, page, registration, session_id, song, status, ts, user_agent, user_id,
  count(*) AS copies
FROM app_log GROUP BY ALL
"""

EVENT_LOG_QUALITY_REPORT_SQL = """
SELECT 'repeated_row' AS rule, (SELECT count(*) FROM app_log)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_log)) AS violations
UNION ALL SELECT 'logged_in_without_user', count(*) FILTER (WHERE auth = 'Logged In' AND user_id IS NULL) FROM app_log
UNION ALL SELECT 'play_without_song', count(*) FILTER (WHERE page = 'NextSong'
  AND (song IS NULL OR artist IS NULL OR length IS NULL)) FROM app_log
UNION ALL SELECT 'song_outside_play', count(*) FILTER (WHERE page <> 'NextSong' AND song IS NOT NULL) FROM app_log
UNION ALL SELECT 'bad_level', count(*) FILTER (WHERE level IS NULL OR level NOT IN ('free', 'paid')) FROM app_log
UNION ALL SELECT 'bad_status', count(*) FILTER (WHERE status IS NULL OR status < 100 OR status > 599) FROM app_log
"""

CATALOG_MATCH_RATE_BY_DAY_SQL = """
WITH k AS (SELECT DISTINCT title, artist_name FROM song_catalog),
p AS (SELECT a.ts, k.title IS NOT NULL AS matched FROM app_log a
      LEFT JOIN k ON a.song = k.title AND a.artist = k.artist_name WHERE a.page = 'NextSong')
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS plays,
  count(*) FILTER (WHERE matched) AS matched,
  CAST(count(*) FILTER (WHERE matched) AS DOUBLE) / count(*) AS match_rate
FROM p GROUP BY 1
"""

UNMATCHED_PLAY_PAIRS_SQL = """
WITH k AS (SELECT DISTINCT title, artist_name FROM song_catalog),
nk AS (SELECT DISTINCT lower(trim(nfc_normalize(title), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS nt,
         lower(trim(nfc_normalize(artist_name), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS na FROM k),
u AS (SELECT a.song, a.artist, count(*) AS plays FROM app_log a
      LEFT JOIN k ON a.song = k.title AND a.artist = k.artist_name
      WHERE a.page = 'NextSong' AND k.title IS NULL GROUP BY ALL)
SELECT u.song, u.artist, u.plays, EXISTS (SELECT 1 FROM nk
  WHERE nk.nt = lower(trim(nfc_normalize(u.song), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
    AND nk.na = lower(trim(nfc_normalize(u.artist), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))) AS near_match
FROM u
"""

NORMALIZED_CATALOG_MATCH_SQL = """
WITH c AS (SELECT DISTINCT song_id, artist_id,
             lower(trim(nfc_normalize(title), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS nt,
             lower(trim(nfc_normalize(artist_name), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS na
           FROM song_catalog),
p AS (SELECT *, lower(trim(nfc_normalize(song), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS ns,
        lower(trim(nfc_normalize(artist), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS nr
      FROM app_log WHERE page = 'NextSong')
SELECT DISTINCT make_timestamp((p.ts // 1000) * 1000000) AS start_time, p.user_id, p.level,
  c.song_id, c.artist_id, p.session_id, p.location, p.user_agent
FROM p LEFT JOIN c ON p.ns = c.nt AND p.nr = c.na
"""

PLAY_LENGTH_MISMATCH_SQL = """
WITH p AS (SELECT DISTINCT * FROM app_log WHERE page = 'NextSong'),
c AS (SELECT DISTINCT * FROM song_catalog),
j AS (SELECT c.song_id, p.length, c.duration FROM p JOIN c ON p.song = c.title AND p.artist = c.artist_name)
SELECT song_id, count(*) AS pairs,
  count(*) FILTER (WHERE length IS NULL OR abs(length - duration) > 1.0) AS mismatched,
  max(abs(length - duration)) AS max_abs_diff
FROM j GROUP BY song_id
"""
