"""Listener analytics over the typed event log.

All functions take the event log DataFrame (``app_log`` layout) and return
a lazy DataFrame. "Distinct rows" means whole-row dedup of the log first, so
re-delivered events count once; other reports count repeats as logged.
Grouped counts use plain aggregates, which Spark combines map-side before
the shuffle, so a very busy listener or day does not land whole on a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import platform
from playmart.functions.time import event_time, utc_day, utc_hour_of_day, week_monday
from playmart.operators.sequences import time_bucket, with_previous, with_run_start
from playmart.operators.star import PLAY_PAGE

SESSION_GAP_MS = 1_800_000
ADVERT_PAGE = "Roll Advert"
CANCEL_PAGE = "Cancellation Confirmation"

def _is_play():
    return F.col("page") == PLAY_PAGE


def _one():
    return F.lit(1)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, _one()))


def advert_exposure(app_log: DataFrame) -> DataFrame:
    """Adverts shown per free listener relative to their free plays."""
    rows = app_log.where(F.col("user_id").isNotNull() & (F.col("level") == "free")).distinct()
    agg = rows.groupBy("user_id").agg(
        _count_if(F.col("page") == ADVERT_PAGE).alias("adverts"),
        _count_if(_is_play()).alias("free_plays"),
    )
    return agg.withColumn(
        "adverts_per_100_plays",
        F.when(F.col("free_plays") > 0, 100.0 * F.col("adverts") / F.col("free_plays")),
    )


def error_rate_by_hour(app_log: DataFrame) -> DataFrame:
    """Events, 404 errors and their share per UTC hour of day (repeats counted)."""
    agg = app_log.groupBy(utc_hour_of_day("ts").alias("hour")).agg(
        F.count(_one()).alias("events"), _count_if(F.col("status") == 404).alias("errors")
    )
    return agg.withColumn("error_rate", F.col("errors") / F.col("events"))


def page_actions_by_level(app_log: DataFrame) -> DataFrame:
    """Events and distinct listeners per (page, level), repeats counted."""
    return app_log.groupBy("page", "level").agg(
        F.count(_one()).alias("events"), F.countDistinct("user_id").alias("listeners")
    )


def _listener_plays(app_log: DataFrame) -> DataFrame:
    return app_log.where(_is_play() & F.col("user_id").isNotNull())


def daily_active_listeners(app_log: DataFrame) -> DataFrame:
    """Distinct listeners with a play per UTC day, overall and on paid plays."""
    return _listener_plays(app_log).groupBy(utc_day("ts").alias("day")).agg(
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias(
            "paid_listeners"
        ),
        F.count(_one()).alias("plays"),
    )


def listening_time_by_user(app_log: DataFrame) -> DataFrame:
    """Per listener: distinct plays, seconds listened, first and last play time."""
    agg = _listener_plays(app_log).distinct().groupBy("user_id").agg(
        F.count(_one()).alias("plays"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("total_seconds"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    )
    return agg.select(
        "user_id", "plays", "total_seconds",
        event_time("_first").alias("first_play"), event_time("_last").alias("last_play"),
    )


def plays_by_platform(app_log: DataFrame) -> DataFrame:
    """Plays and distinct listeners per client platform (repeats counted)."""
    return app_log.where(_is_play()).groupBy(platform("user_agent").alias("platform")).agg(
        F.count(_one()).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def repeat_listens_same_day(app_log: DataFrame) -> DataFrame:
    """(listener, day, song, artist) groups of distinct plays with 2 or more plays."""
    rows = app_log.where(_is_play() & F.col("user_id").isNotNull() & F.col("song").isNotNull())
    agg = rows.distinct().groupBy(
        "user_id", utc_day("ts").alias("day"), "song", "artist"
    ).agg(F.count(_one()).alias("plays"))
    return agg.where(F.col("plays") >= 2)


def top_songs_per_day(app_log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most played (song, artist) pairs of each UTC day, ties kept.

    rank = 1 + pairs that day with more plays. Filtering ``rank <= k`` lets
    Spark limit each day's candidates per partition before the shuffle.
    """
    counts = (
        app_log.where(_is_play() & F.col("song").isNotNull())
        .distinct()
        .groupBy(utc_day("ts").alias("day"), "song", "artist")
        .agg(F.count(_one()).alias("plays"))
    )
    w = Window.partitionBy("day").orderBy(F.col("plays").desc())
    ranked = counts.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def session_summary(app_log: DataFrame) -> DataFrame:
    """One row per session_id over distinct events: listener, span, events, plays, songs, seconds."""
    rows = app_log.distinct()
    agg = rows.groupBy("session_id").agg(
        F.max("user_id").alias("user_id"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count(_one()).alias("events"),
        _count_if(_is_play()).alias("plays"),
        F.countDistinct(F.when(_is_play(), F.col("song")), F.when(_is_play(), F.col("artist"))).alias(
            "distinct_songs"
        ),
        F.coalesce(F.sum(F.when(_is_play(), F.col("length"))), F.lit(0.0)).alias(
            "listened_seconds"
        ),
    )
    return agg.select(
        "session_id", "user_id",
        event_time("_first").alias("first_event"), event_time("_last").alias("last_event"),
        "events", "plays", "distinct_songs", "listened_seconds",
    )


def sessions_by_inactivity(app_log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions rebuilt per listener: a gap over ``gap_ms`` starts a new one.

    Over distinct events with a user id, any page, ignoring session_id.
    """
    events = (
        app_log.where(F.col("user_id").isNotNull())
        .distinct()
        .select("user_id", "ts", _is_play().alias("is_play"))
    )
    prev = with_previous(events, ["user_id"], ["ts"], ["ts"], time_bucket("ts"))
    starts = ~F.col("has_prev") | ((F.col("ts") - F.col("prev_ts")) > gap_ms)
    labelled = with_run_start(prev, ["user_id"], "ts", starts, time_bucket("ts"), "start_ts")
    agg = labelled.groupBy("user_id", "start_ts").agg(
        F.max("ts").alias("_end"),
        F.count(_one()).alias("events"),
        _count_if(F.col("is_play")).alias("plays"),
    )
    return agg.select(
        "user_id",
        event_time("start_ts").alias("session_start"),
        event_time("_end").alias("session_end"),
        "events",
        "plays",
    )


def level_steps(app_log: DataFrame) -> DataFrame:
    """Each listener event (user_id, ts, level) with the level of the event before it.

    Events are ordered by ts, equal ts by level; exact repeats are dropped
    first since they can only add pairs of equal levels.
    """
    events = app_log.where(F.col("user_id").isNotNull()).select("user_id", "ts", "level").distinct()
    return with_previous(events, ["user_id"], ["ts", "level"], ["level"], time_bucket("ts"))


def level_changes(app_log: DataFrame) -> DataFrame:
    """One row per consecutive event pair of a listener whose levels differ."""
    steps = level_steps(app_log)
    changed = F.col("has_prev") & ~F.col("prev_level").eqNullSafe(F.col("level"))
    return steps.where(changed).select(
        "user_id",
        event_time("ts").alias("changed_at"),
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def level_changes_by_user(app_log: DataFrame) -> DataFrame:
    """First and last level, upgrade and downgrade counts and first paid time per listener."""
    steps = level_steps(app_log)
    agg = steps.groupBy("user_id").agg(
        F.min(F.struct("ts", "level")).alias("_first"),
        F.max(F.struct("ts", "level")).alias("_last"),
        _count_if(F.col("has_prev") & (F.col("prev_level") == "free") & (F.col("level") == "paid"))
        .alias("upgrades"),
        _count_if(F.col("has_prev") & (F.col("prev_level") == "paid") & (F.col("level") == "free"))
        .alias("downgrades"),
        F.min(F.when(F.col("level") == "paid", F.col("ts"))).alias("_paid"),
    )
    return agg.select(
        "user_id",
        F.col("_first.level").alias("first_level"),
        F.col("_last.level").alias("last_level"),
        "upgrades",
        "downgrades",
        event_time("_paid").alias("first_paid"),
    )


def user_level_history(app_log: DataFrame) -> DataFrame:
    """Type-2 history: one row per maximal run of equal levels per listener.

    Only period starts are kept (a handful per listener), so the window
    that links each period to the next is small.
    """
    steps = level_steps(app_log)
    opens = steps.where(~F.col("has_prev") | ~F.col("prev_level").eqNullSafe(F.col("level")))
    w = Window.partitionBy("user_id").orderBy("ts", "level")
    periods = opens.select("user_id", "level", "ts", F.lead("ts").over(w).alias("_next"))
    return periods.select(
        "user_id",
        "level",
        event_time("ts").alias("valid_from"),
        event_time("_next").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


#: A busy listener's plays are dealt to so many tasks, by their time.
PLAY_PARTS = 16


def plays_until(app_log: DataFrame, cancels: DataFrame) -> DataFrame:
    """Play rows of the listeners in ``cancels`` (user_id, cancel_ts) before that time, with the ``part`` they were dealt to."""
    every = F.explode(F.sequence(F.lit(0), F.lit(PLAY_PARTS - 1)))
    part = F.pmod(F.xxhash64("ts"), F.lit(PLAY_PARTS)).cast("int")
    return (
        app_log.where(_is_play()).withColumn("part", part)
        .join(cancels.withColumn("part", every), ["user_id", "part"])
        .where(F.col("ts") < F.col("cancel_ts"))
        .drop("cancel_ts")
    )


def cancelled_listeners(app_log: DataFrame) -> DataFrame:
    """Listeners who confirmed a cancellation: when, at which level, distinct plays before."""
    cancels = (
        app_log.where((F.col("page") == CANCEL_PAGE) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.struct("ts", "level")).alias("_c"))
        .select("user_id", F.col("_c.ts").alias("cancel_ts"), F.col("_c.level").alias("level_at_cancel"))
    )
    before = (
        plays_until(app_log, cancels.select("user_id", "cancel_ts"))
        .distinct()
        .groupBy("user_id")
        .agg(F.count(_one()).alias("plays_before"))
    )
    return cancels.join(before, "user_id", "left").select(
        "user_id",
        event_time("cancel_ts").alias("cancelled_at"),
        "level_at_cancel",
        F.coalesce(F.col("plays_before"), F.lit(0)).cast("bigint").alias("plays_before"),
    )


def weekly_retention_cohorts(app_log: DataFrame) -> DataFrame:
    """Cohorts by the Monday of each listener's first play week, active members per later week."""
    weeks = (
        _listener_plays(app_log)
        .select("user_id", week_monday(utc_day("ts")).alias("week"))
        .distinct()
    )
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(_one()).alias("cohort_size"))
    active = (
        weeks.join(cohorts, "user_id")
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(F.count(_one()).alias("active"))
    )
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "active", "cohort_size"
    )


def song_transition_pairs(app_log: DataFrame) -> DataFrame:
    """How often one (song, artist) directly follows another within a session.

    Distinct plays ordered per session by (ts, item_in_session, song,
    artist), NULLs first; NULL songs or artists are kept as values.
    """
    rows = (
        app_log.where(_is_play())
        .distinct()
        .select("session_id", "ts", "item_in_session", "song", "artist")
    )
    steps = with_previous(
        rows,
        ["session_id"],
        ["ts", "item_in_session", "song", "artist"],
        ["song", "artist"],
        time_bucket("ts"),
    )
    return (
        steps.where(F.col("has_prev"))
        .groupBy(
            F.col("prev_song").alias("from_song"),
            F.col("prev_artist").alias("from_artist"),
            F.col("song").alias("to_song"),
            F.col("artist").alias("to_artist"),
        )
        .agg(F.count(_one()).alias("transitions"))
    )


def latest_user_attributes(plays: DataFrame) -> DataFrame:
    """Per listener, the attributes of their latest play plus its ``ts``.

    Ties on ts go to the greatest (level, first_name, last_name, gender),
    NULL lowest; the pick is a max over a struct, so it merges the same way
    whether applied to all plays at once or batch by batch.
    """
    rows = plays.where(_is_play() & F.col("user_id").isNotNull()) if "page" in plays.columns else plays
    best = rows.groupBy("user_id").agg(
        F.max(F.struct("ts", "level", "first_name", "last_name", "gender")).alias("_b")
    )
    return best.select(
        "user_id",
        F.col("_b.first_name").alias("first_name"),
        F.col("_b.last_name").alias("last_name"),
        F.col("_b.gender").alias("gender"),
        F.col("_b.level").alias("level"),
        F.col("_b.ts").alias("ts"),
    )


# DuckDB statements of the same results, over a view named app_log.
_DISTINCT_PLAYS = "SELECT DISTINCT * FROM app_log WHERE page = 'NextSong'"

ADVERT_EXPOSURE_SQL = """
SELECT user_id,
  count(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
  count(*) FILTER (WHERE page = 'NextSong') AS free_plays,
  CASE WHEN count(*) FILTER (WHERE page = 'NextSong') > 0
       THEN 100.0 * CAST(count(*) FILTER (WHERE page = 'Roll Advert') AS DOUBLE)
            / count(*) FILTER (WHERE page = 'NextSong') END AS adverts_per_100_plays
FROM (SELECT DISTINCT * FROM app_log WHERE user_id IS NOT NULL AND level = 'free')
GROUP BY user_id
"""

ERROR_RATE_BY_HOUR_SQL = """
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, count(*) AS events,
  count(*) FILTER (WHERE status = 404) AS errors,
  CAST(count(*) FILTER (WHERE status = 404) AS DOUBLE) / count(*) AS error_rate
FROM app_log GROUP BY 1
"""

PAGE_ACTIONS_BY_LEVEL_SQL = """
SELECT page, level, count(*) AS events, count(DISTINCT user_id) AS listeners
FROM app_log GROUP BY page, level
"""

DAILY_ACTIVE_LISTENERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(DISTINCT user_id) AS listeners,
  count(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_listeners, count(*) AS plays
FROM app_log WHERE page = 'NextSong' AND user_id IS NOT NULL GROUP BY 1
"""

LISTENING_TIME_BY_USER_SQL = """
SELECT user_id, count(*) AS plays, coalesce(sum(length), 0.0) AS total_seconds,
  make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play
FROM (SELECT DISTINCT * FROM app_log WHERE page = 'NextSong' AND user_id IS NOT NULL)
GROUP BY user_id
"""

PLAYS_BY_PLATFORM_SQL = """
SELECT CASE WHEN user_agent IS NULL THEN NULL
            WHEN contains(user_agent, 'iPhone') THEN 'iOS'
            WHEN contains(user_agent, 'Android') THEN 'Android'
            WHEN contains(user_agent, 'Windows') THEN 'Windows'
            WHEN contains(user_agent, 'Macintosh') THEN 'macOS'
            WHEN contains(user_agent, 'Linux') THEN 'Linux'
            ELSE 'other' END AS platform,
  count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM app_log WHERE page = 'NextSong' GROUP BY 1
"""

REPEAT_LISTENS_SAME_DAY_SQL = """
SELECT user_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day, song, artist, count(*) AS plays
FROM (SELECT DISTINCT * FROM app_log
      WHERE page = 'NextSong' AND user_id IS NOT NULL AND song IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 2
"""

TOP_SONGS_PER_DAY_SQL = f"""
SELECT day, song, artist, plays, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT day, song, artist, plays, rank() OVER (PARTITION BY day ORDER BY plays DESC) AS rnk
  FROM (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, song, artist, count(*) AS plays
        FROM ({_DISTINCT_PLAYS} AND song IS NOT NULL) GROUP BY ALL))
WHERE rnk <= 3
"""

SESSION_SUMMARY_SQL = """
SELECT session_id, max(user_id) AS user_id,
  make_timestamp(min(ts) * 1000) AS first_event, make_timestamp(max(ts) * 1000) AS last_event,
  count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
  count(DISTINCT CASE WHEN page = 'NextSong' THEN song || chr(0) || artist END) AS distinct_songs,
  coalesce(sum(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS listened_seconds
FROM (SELECT DISTINCT * FROM app_log) GROUP BY session_id
"""

SESSIONS_BY_INACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT * FROM app_log WHERE user_id IS NOT NULL),
s AS (SELECT user_id, ts, page,
        CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS brk
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sn
      FROM s)
SELECT user_id, make_timestamp(min(ts) * 1000) AS session_start,
  make_timestamp(max(ts) * 1000) AS session_end, count(*) AS events,
  count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM g GROUP BY user_id, sn
"""

LEVEL_CHANGES_BY_USER_SQL = """
WITH e AS (SELECT user_id, ts, level,
             lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev
           FROM app_log WHERE user_id IS NOT NULL)
SELECT user_id, first(level ORDER BY ts, level) AS first_level,
  last(level ORDER BY ts, level) AS last_level,
  count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS upgrades,
  count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS downgrades,
  make_timestamp(min(ts) FILTER (WHERE level = 'paid') * 1000) AS first_paid
FROM e GROUP BY user_id
"""

USER_LEVEL_HISTORY_SQL = """
WITH e AS (SELECT user_id, ts, level,
             lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev,
             row_number() OVER (PARTITION BY user_id ORDER BY ts, level) AS rn
           FROM (SELECT DISTINCT user_id, ts, level FROM app_log WHERE user_id IS NOT NULL)),
p AS (SELECT user_id, level, ts FROM e WHERE rn = 1 OR prev IS DISTINCT FROM level)
SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from,
  make_timestamp(lead(ts) OVER w * 1000) AS valid_to, lead(ts) OVER w IS NULL AS is_current
FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts, level)
"""

LEVEL_CHANGE_EVENTS_SQL = """
WITH e AS (SELECT user_id, ts, level,
             lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev,
             row_number() OVER (PARTITION BY user_id ORDER BY ts, level) AS rn
           FROM (SELECT DISTINCT user_id, ts, level FROM app_log WHERE user_id IS NOT NULL))
SELECT user_id, make_timestamp(ts * 1000) AS changed_at, prev AS from_level, level AS to_level
FROM e WHERE rn > 1 AND prev IS DISTINCT FROM level
"""

CANCELLED_LISTENERS_SQL = """
WITH c AS (SELECT user_id, min(ts) AS cts FROM app_log
           WHERE page = 'Cancellation Confirmation' AND user_id IS NOT NULL GROUP BY user_id),
cl AS (SELECT c.user_id, c.cts, min(a.level) AS lvl FROM c JOIN app_log a
         ON a.user_id = c.user_id AND a.ts = c.cts AND a.page = 'Cancellation Confirmation'
       GROUP BY ALL),
pb AS (SELECT user_id, count(*) AS n FROM (
         SELECT DISTINCT a.* FROM app_log a JOIN c USING (user_id)
         WHERE a.page = 'NextSong' AND a.ts < c.cts) GROUP BY user_id)
SELECT cl.user_id, make_timestamp(cl.cts * 1000) AS cancelled_at, cl.lvl AS level_at_cancel,
  coalesce(pb.n, 0) AS plays_before
FROM cl LEFT JOIN pb USING (user_id)
"""

WEEKLY_RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT user_id,
             CAST(date_trunc('week', CAST(make_timestamp(ts * 1000) AS DATE)) AS DATE) AS week
           FROM app_log WHERE page = 'NextSong' AND user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cw FROM w GROUP BY user_id),
s AS (SELECT cw, count(*) AS n FROM c GROUP BY cw)
SELECT c.cw AS cohort_week, CAST(datediff('day', c.cw, w.week) / 7 AS INTEGER) AS week_offset,
  count(*) AS active, s.n AS cohort_size
FROM w JOIN c USING (user_id) JOIN s ON s.cw = c.cw GROUP BY ALL
"""

SONG_TRANSITION_PAIRS_SQL = f"""
WITH t AS (SELECT lag(song) OVER w AS fs, lag(artist) OVER w AS fa, song, artist,
             row_number() OVER w AS rn
           FROM ({_DISTINCT_PLAYS})
           WINDOW w AS (PARTITION BY session_id
                        ORDER BY ts, item_in_session, song NULLS FIRST, artist NULLS FIRST))
SELECT fs AS from_song, fa AS from_artist, song AS to_song, artist AS to_artist,
  count(*) AS transitions
FROM t WHERE rn > 1 GROUP BY ALL
"""

LATEST_USER_ATTRIBUTES_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, level DESC NULLS LAST,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM app_log WHERE page = 'NextSong' AND user_id IS NOT NULL)
WHERE rn = 1
"""


def region_of(location: str = "location"):
    """Region code of a listener location: the text after its last ", " (NULL if none)."""
    loc = F.col(location)
    return F.when(loc.contains(", "), F.substring_index(loc, ", ", -1))


def listener_region_rollup(app_log: DataFrame) -> DataFrame:
    """Plays (repeats counted) and distinct listeners per region code of the listener location."""
    return app_log.where(_is_play()).groupBy(region_of().alias("region")).agg(
        F.count(_one()).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


LISTENER_REGION_ROLLUP_SQL = """
SELECT CASE WHEN contains(location, ', ') THEN split_part(location, ', ', -1) END AS region,
  count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM app_log WHERE page = 'NextSong' GROUP BY 1
"""
