"""Hand-computed answers on tiny made-up inputs that hit every semantic corner.

The songs, listeners and events below are invented for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from playmart import schemas
from playmart.operators import listening, reports, star
from playmart.plans import warehouse as wh
from playmart.session import scratch_dir

SONGS = [
    # song_id, title, artist_id, artist_name, artist_location
    ("S1", "Alpha", "A1", "Ann", "Oslo"),
    ("S1", "Alpha", "A1", "Ann", "Oslo"),  # exact duplicate
    ("S2", "Beta", "A1", "Ann feat. Bo", "Oslo"),  # alias of A1
    ("S3", "Alpha", "A2", "Cy", ""),  # shared title, empty place
    ("S4", "Gamma", "A3", "Di", None),
    ("S5", "Gamma", "A3", "Di", None),  # second match for the same play
]

EVENTS = [
    # ts, page, user_id, level, song, artist, session_id, location
    (1541289600100, "NextSong", 1, "free", "Alpha", "Ann", 10, "North"),  # a Sunday
    (1541289600900, "NextSong", 1, "free", "Alpha", "Ann", 10, "North"),  # same second
    (1541376000000, "NextSong", 1, "paid", "Alpha", "Cy", 11, "North"),  # level change
    (1546300799999, "NextSong", 2, "free", "Gamma", "Di", 20, "South"),  # two matches
    (1541376000500, "NextSong", 2, "free", "alpha", "Ann", 21, "South"),  # wrong case
    (1541379600000, "NextSong", None, "free", "Beta", "Ann feat. Bo", 30, None),  # no user
    (1541383200000, "Home", 3, "free", None, None, 40, "North"),  # not a play
]


def _songs(spark, rows=SONGS):
    cols = schemas.columns(schemas.SONG_CATALOG)
    out = []
    for song_id, title, artist_id, name, place in rows:
        r = dict.fromkeys(cols)
        r.update(song_id=song_id, title=title, artist_id=artist_id, artist_name=name,
                 artist_location=place)
        out.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(out, schemas.SONG_CATALOG)


def _events(spark, rows=EVENTS):
    cols = schemas.columns(schemas.EVENT_LOG)
    out = []
    for ts, page, user, level, song, artist, session, location in rows:
        r = dict.fromkeys(cols)
        r.update(ts=ts, page=page, user_id=user, level=level, song=song, artist=artist,
                 session_id=session, location=location, auth="Logged In", method="PUT",
                 status=200, item_in_session=0)
        out.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(out, schemas.EVENT_LOG)


def _pairs(df, key, value):
    return sorted(((r[key], r[value]) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def star_frames(spark):
    log, cat = _events(spark), _songs(spark)
    return {
        "fact": star.build_songplays_fact(log, cat),
        "users": star.build_user_dim(log),
        "songs": star.build_song_dim(cat),
        "artists": star.build_artist_dim(cat),
        "time": star.build_time_dim(log),
    }


def test_row_counts(star_frames):
    counts = {k: v.count() for k, v in star_frames.items()}
    assert counts == {"fact": 6, "users": 3, "songs": 5, "artists": 4, "time": 4}


def test_last_second_of_2018(star_frames):
    row = star_frames["time"].where("start_time = timestamp_ntz'2018-12-31 23:59:59'").first()
    assert (row.hour, row.day, row.week, row.month, row.year, row.weekday) == (23, 31, 1, 12, 2018, 1)


def test_reports(star_frames):
    f = star_frames
    assert reports.total_songplays(f["fact"]).first()[0] == 6
    assert _pairs(reports.top_songs(f["fact"], f["songs"]), 0, 1) == [("Alpha", 2), ("Beta", 1), ("Gamma", 2)]
    assert _pairs(reports.top_users(f["fact"], f["users"]), "user_id", "play_count") == [(1, 4), (2, 3)]
    assert _pairs(reports.top_artists(f["fact"], f["artists"]), 0, 1) == sorted(
        [("Ann", 2), ("Ann feat. Bo", 2), ("Cy", 1), ("Di", 2)], key=repr)
    assert _pairs(reports.plays_by_hour(f["fact"], f["time"]), 0, 1) == [(0, 3), (1, 1), (23, 2)]
    assert _pairs(reports.plays_by_level(f["fact"]), 0, 1) == [("free", 5), ("paid", 1)]
    assert _pairs(reports.top_locations(f["fact"]), 0, 1) == sorted(
        [("North", 2), ("South", 3), (None, 1)], key=repr)
    assert sorted(map(tuple, reports.top_artist_by_location(f["fact"], f["artists"]).collect()), key=repr) == sorted(
        [("", "Cy", 1, 1), ("Oslo", "Ann", 2, 1), (None, "Di", 2, 1)], key=repr)
    assert _pairs(reports.plays_by_weekday(f["fact"], f["time"]), 0, 1) == [(0, 1), (1, 5)]


def test_second_load_doubles_tables_and_quadruples_joined_counts(spark):
    w = wh.Warehouse(spark, scratch_dir(spark, "edge"))
    w.reset()
    for _ in range(2):
        wh.run_etl(w, _events(spark), _songs(spark))
    counts = {r[0]: r[1] for r in w.row_counts().collect()}
    assert counts == {"staging_events": 14, "staging_songs": 12, "fact_songplays": 12,
                      "dim_users": 6, "dim_songs": 10, "dim_artists": 8, "dim_time": 8}
    frames = wh.report_frames(w)
    assert frames["total_songplays"].first()[0] == 12
    assert _pairs(frames["top_songs"], 0, 1) == [("Alpha", 8), ("Beta", 4), ("Gamma", 8)]


def test_empty_inputs(spark):
    log = _events(spark, [])
    cat = _songs(spark, [])
    fact = star.build_songplays_fact(log, cat)
    assert [tuple(r) for r in reports.total_songplays(fact).collect()] == [(0,)]
    assert reports.top_songs(fact, star.build_song_dim(cat)).count() == 0
    assert reports.plays_by_hour(fact, star.build_time_dim(log)).count() == 0
    assert reports.top_artist_by_location(fact, star.build_artist_dim(cat)).count() == 0


def test_session_gap_boundaries(spark):
    gap = listening.SESSION_GAP_MS
    base = 1_700_000_000_000 - (1_700_000_000_000 % 3_600_000) + 3_599_000  # 1 s before an hour edge
    rows = [
        (base, "NextSong", 5, "free", "a", "x", 1, "L"),
        (base + gap, "Home", 5, "free", None, None, 1, "L"),  # exactly 30 min: same session
        (base + 2 * gap + 1, "NextSong", 5, "free", "b", "x", 1, "L"),  # 30 min + 1 ms: new
        (base + 2 * gap + 1, "NextSong", 5, "free", "b", "x", 1, "L"),  # exact repeat
        (base + 10 * gap, "NextSong", 6, "paid", "c", None, 2, "L"),
    ]
    got = sorted((r.user_id, r.events, r.plays) for r in listening.sessions_by_inactivity(_events(spark, rows)).collect())
    assert got == [(5, 1, 1), (5, 2, 1), (6, 1, 1)]


def test_level_order_on_equal_ts_and_periods(spark):
    rows = [
        (1_000, "Home", 9, "paid", None, None, 1, "L"),
        (1_000, "Home", 9, "free", None, None, 1, "L"),  # same ts: free sorts first
        (2_000, "Home", 9, "paid", None, None, 1, "L"),
        (90_000_000, "Home", 9, "free", None, None, 2, "L"),  # a later hour bucket
    ]
    log = _events(spark, rows)
    row = listening.level_changes_by_user(log).first()
    assert (row.first_level, row.last_level, row.upgrades, row.downgrades) == ("free", "free", 1, 1)
    assert row.first_paid == dt.datetime(1970, 1, 1, 0, 0, 1)
    history = sorted((r.level, r.valid_from, r.valid_to, r.is_current)
                     for r in listening.user_level_history(log).collect())
    t = dt.datetime(1970, 1, 1)
    assert history == [
        ("free", t + dt.timedelta(seconds=1), t + dt.timedelta(seconds=1), False),
        ("free", t + dt.timedelta(milliseconds=90_000_000), None, True),
        ("paid", t + dt.timedelta(seconds=1), t + dt.timedelta(milliseconds=90_000_000), False),
    ]
