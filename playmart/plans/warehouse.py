"""The warehouse: seven tables in a Spark catalog database, and the jobs that fill them.

Tables are Parquet, created with ``CREATE TABLE IF NOT EXISTS``, dropped with
``DROP TABLE IF EXISTS``. Each table is partitioned by ``load_id``, a
lineage column naming the load that wrote the rows. A load writes exactly
one partition of each table with ``INSERT OVERWRITE ... PARTITION``, so
rewriting a load's table replaces what an earlier attempt wrote instead of
adding to it. A small journal table records which table writes of a load
finished; a restarted load skips those and redoes the rest. Loads append:
two loads without a reset double every table, as the original ETL did.

Writes select columns by name before inserting, so a caller's column order
never moves values between columns of the same type.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.time import utc_day
from playmart.operators import reports, star
from playmart.session import cut_lineage, temporary_copy

STAR_TABLES = ["fact_songplays", "dim_users", "dim_songs", "dim_artists", "dim_time"]
STAGING_TABLES = ["staging_events", "staging_songs"]
JOURNAL = "_load_journal"
STARTED, COMPLETED = "started", "completed"


class Warehouse:
    """One warehouse database rooted at ``location`` (shared storage)."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database or f"playmart_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'"
        )

    # -- catalog --------------------------------------------------------
    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create_tables(self) -> None:
        """Create each missing table; existing tables and their rows are left alone."""
        for table, schema in {**schemas.WAREHOUSE_TABLES, **schemas.QUARANTINE_TABLES}.items():
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}, load_id string) "
                "USING parquet PARTITIONED BY (load_id)"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(JOURNAL)} "
            "(load_id string, step string, recorded_at timestamp_ntz) USING parquet"
        )

    def drop_tables(self) -> DataFrame:
        """Drop the seven tables (and the journal) if present.

        Returns (table_name, existed_before, exists_after) per table.
        """
        rows = []
        for table in [*schemas.WAREHOUSE_TABLES, *schemas.QUARANTINE_TABLES, JOURNAL]:
            existed = self.spark.catalog.tableExists(f"{self.database}.{table}")
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
            if table in schemas.WAREHOUSE_TABLES:
                rows.append((table, existed, self.spark.catalog.tableExists(f"{self.database}.{table}")))
        return self.spark.createDataFrame(
            rows, "table_name string, existed_before boolean, exists_after boolean"
        )

    def reset(self) -> None:
        """Leave the seven tables present and empty."""
        self.drop_tables()
        self.create_tables()

    def columns(self) -> DataFrame:
        """(table_name, position, column_name, data_type) of the stored tables."""
        rows = []
        for table in schemas.WAREHOUSE_TABLES:
            for i, f in enumerate(self.spark.table(self.name(table)).schema.fields):
                if f.name != "load_id":
                    rows.append((table, i + 1, f.name, f.dataType.simpleString()))
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, data_type string"
        )

    # -- rows -----------------------------------------------------------
    @staticmethod
    def schema(table: str):
        return {**schemas.WAREHOUSE_TABLES, **schemas.QUARANTINE_TABLES}[table]

    def read(self, table: str) -> DataFrame:
        """The stored rows of ``table`` in its declared columns (no lineage column)."""
        return self.spark.table(self.name(table)).select(*schemas.columns(self.schema(table)))

    def read_load(self, table: str, load_id: str) -> DataFrame:
        """The rows one load wrote (partition pruning reads only that folder)."""
        return (
            self.spark.table(self.name(table))
            .where(F.col("load_id") == load_id)
            .select(*schemas.columns(self.schema(table)))
        )

    def write_load(self, table: str, df: DataFrame, load_id: str, new: bool = False) -> None:
        """Replace the rows ``load_id`` holds in ``table`` with ``df`` (columns by name).

        A ``new`` load has none yet; only its rows may be computed from the table itself.
        """
        cols = schemas.columns(self.schema(table))
        view = f"_pm_{uuid.uuid4().hex[:12]}"
        # The view and the insert use the frame's own session (a streaming
        # micro-batch runs in a clone of the session that built the query).
        session = df.sparkSession
        df.select(*cols).createOrReplaceTempView(view)
        try:
            col_list = ", ".join(f"`{c}`" for c in cols)
            session.sql(
                f"INSERT {'INTO' if new else 'OVERWRITE'} TABLE {self.name(table)} PARTITION (load_id = '{load_id}') "
                f"SELECT {col_list} FROM `{view}`"
            )
        finally:
            session.catalog.dropTempView(view)

    def append(self, table: str, df: DataFrame) -> str:
        """Append ``df`` to ``table`` as a new load, matching columns by name."""
        load_id = new_load_id()
        self.write_load(table, df, load_id)
        return load_id

    def remove(self, table: str, gone: DataFrame) -> None:
        """Remove the rows of ``table`` that equal a row of ``gone`` in all its columns; NULL equals NULL.

        Only loads that hold such rows are written again, each whole. ``gone``
        must not be computed from the table; store or checkpoint it first.
        """

        def same(rows: DataFrame) -> Column:
            return reduce(and_, [rows[c].eqNullSafe(gone[c]) for c in gone.columns])

        stored = self.spark.table(self.name(table))
        for (load_id,) in stored.join(gone, same(stored), "left_semi").select("load_id").distinct().collect():
            rows = self.read_load(table, load_id)
            # Read from the partition that is written, so the rows are stored first.
            with temporary_copy(rows.join(gone, same(rows), "left_anti")) as kept:
                self.write_load(table, kept, load_id)

    def next_songplay_id(self, excluding_load: str | None = None) -> int:
        """One more than the largest stored songplay_id (0 when none), other loads only."""
        fact = self.spark.table(self.name("fact_songplays"))
        if excluding_load:
            fact = fact.where(F.col("load_id") != excluding_load)
        top = fact.agg(F.max("songplay_id")).first()[0]
        return 0 if top is None else int(top) + 1

    def row_counts(self) -> DataFrame:
        """Row count of each of the seven tables (0 when empty, never missing)."""
        return reports.table_row_counts({t: self.read(t) for t in schemas.WAREHOUSE_TABLES})

    # -- journal --------------------------------------------------------
    def record(self, load_id: str, step: str) -> None:
        """Append one (load_id, step, time) row to the load journal."""
        stamp = dt.datetime.now(dt.UTC).replace(tzinfo=None).isoformat(sep=" ")
        self.spark.sql(
            f"INSERT INTO {self.name(JOURNAL)} VALUES "
            f"('{_quoted(load_id)}', '{_quoted(step)}', TIMESTAMP_NTZ '{stamp}')"
        )

    def steps_done(self, load_id: str) -> set[str]:
        rows = (
            self.spark.table(self.name(JOURNAL))
            .where(F.col("load_id") == load_id)
            .select("step")
            .distinct()
            .collect()
        )
        return {r[0] for r in rows}

    def unfinished_load(self) -> str | None:
        """The most recent load that started but never completed, if any."""
        j = self.spark.table(self.name(JOURNAL))
        per_load = j.groupBy("load_id").agg(
            F.max(F.when(F.col("step") == STARTED, F.col("recorded_at"))).alias("started"),
            F.max((F.col("step") == COMPLETED).cast("int")).alias("done"),
        )
        row = (
            per_load.where(F.col("started").isNotNull() & (F.col("done") == 0))
            .orderBy(F.col("started").desc())
            .select("load_id")
            .first()
        )
        return None if row is None else row[0]


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def new_load_id() -> str:
    stamp = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def reset_warehouse(warehouse: Warehouse) -> None:
    warehouse.reset()


def run_etl(
    warehouse: Warehouse,
    app_log: DataFrame,
    song_catalog: DataFrame,
    load_id: str | None = None,
    after_write: Callable[[str, str], None] | None = None,
) -> str:
    """Stage both inputs, then append the fact and the four dimensions. Returns the load id.

    Every call is a load of its own. To finish one that was stopped, pass the
    same inputs and its ``load_id``: table writes the journal marks as done
    are skipped, the others are rewritten whole, so the warehouse ends as
    after one uninterrupted load. A load that is complete stays as it is.
    ``after_write(load_id, table)`` is called after each table write is
    recorded (progress reporting).
    """
    warehouse.create_tables()
    load_id = load_id or new_load_id()
    done = warehouse.steps_done(load_id)
    if COMPLETED in done:
        return load_id
    if STARTED not in done:
        warehouse.record(load_id, STARTED)

    def staged_events() -> DataFrame:
        return warehouse.read_load("staging_events", load_id)

    def staged_songs() -> DataFrame:
        return warehouse.read_load("staging_songs", load_id)

    def fact_rows() -> DataFrame:
        first = warehouse.next_songplay_id(excluding_load=load_id)
        return star.assign_songplay_ids(
            star.build_songplays_fact(staged_events(), staged_songs()), first_id=first
        )

    steps: list[tuple[str, Callable[[], DataFrame]]] = [
        ("staging_events", lambda: app_log),
        ("staging_songs", lambda: song_catalog),
        ("fact_songplays", fact_rows),
        ("dim_users", lambda: star.build_user_dim(staged_events())),
        ("dim_songs", lambda: star.build_song_dim(staged_songs())),
        ("dim_artists", lambda: star.build_artist_dim(staged_songs())),
        ("dim_time", lambda: star.build_time_dim(staged_events())),
    ]
    for table, rows in steps:
        if table in done:
            continue
        warehouse.write_load(table, rows(), load_id)
        warehouse.record(load_id, table)
        if after_write is not None:
            after_write(load_id, table)
    warehouse.record(load_id, COMPLETED)
    return load_id


# DuckDB statement of the row counts after one load into an empty warehouse.
ONE_LOAD_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("staging_events", "SELECT * FROM app_log"),
        ("staging_songs", "SELECT * FROM song_catalog"),
        ("fact_songplays", star.SONGPLAYS_FACT_SQL),
        ("dim_users", star.USER_DIM_SQL),
        ("dim_songs", star.SONG_DIM_SQL),
        ("dim_artists", star.ARTIST_DIM_SQL),
        ("dim_time", star.TIME_DIM_SQL),
    ]
)

REPORTS = [
    ("total_songplays", "total_songplays"),
    ("top_songs", "play_count"),
    ("top_users", "play_count"),
    ("top_artists", "play_count"),
    ("plays_by_hour", "total_plays"),
    ("plays_by_level", "song_plays"),
    ("top_locations", "play_count"),
    ("top_artist_by_location", "play_count"),
    ("plays_by_weekday", "total_plays"),
]


def _report_sql(name: str, count_col: str) -> str:
    sql = getattr(reports, f"{name.upper()}_SQL")
    return (
        f"SELECT '{name}' AS report, count(*) AS row_count, "
        f"CAST(coalesce(sum({count_col}), 0) AS BIGINT) AS total FROM ({sql})"
    )


# DuckDB statement of the report summary after one load.
RUN_REPORTS_SQL = " UNION ALL ".join(_report_sql(n, c) for n, c in REPORTS)


def report_frames(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The nine standard reports over the stored warehouse tables, in order."""
    fact = warehouse.read("fact_songplays")
    return {
        "total_songplays": reports.total_songplays(fact),
        "top_songs": reports.top_songs(fact, warehouse.read("dim_songs")),
        "top_users": reports.top_users(fact, warehouse.read("dim_users")),
        "top_artists": reports.top_artists(fact, warehouse.read("dim_artists")),
        "plays_by_hour": reports.plays_by_hour(fact, warehouse.read("dim_time")),
        "plays_by_level": reports.plays_by_level(fact),
        "top_locations": reports.top_locations(fact),
        "top_artist_by_location": reports.top_artist_by_location(fact, warehouse.read("dim_artists")),
        "plays_by_weekday": reports.plays_by_weekday(fact, warehouse.read("dim_time")),
    }


def run_reports(warehouse: Warehouse) -> DataFrame:
    """(report, row_count, total) for each of the nine reports over the stored tables."""
    out = None
    for name, frame in report_frames(warehouse).items():
        count_col = dict(REPORTS)[name]
        one = frame.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(count_col), F.lit(0)).cast("bigint").alias("total"),
        ).select(F.lit(name).alias("report"), "row_count", "total")
        out = one if out is None else out.unionByName(one)
    return out


def erase_listeners(warehouse: Warehouse, listeners: DataFrame) -> DataFrame:
    """Erase every row about some listeners (column ``user_id``) from the seven tables.

    Their events, plays and user rows go, and the seconds in which no other play
    began. Rows without a user stay, as do all song and artist rows, and
    remaining plays keep their ids. Quarantined event lines go too if they name
    an erased listener, or are so broken that they may be about anybody. Only
    loads that hold such rows are written again, each whole, so no stored file
    keeps the erased rows. Returns per table ``rows_erased`` and ``rows_left``.
    """
    before = warehouse.row_counts().select("table_name", F.col("row_count").alias("rows_before"))
    before = cut_lineage(before)
    with temporary_copy(listeners.where("user_id IS NOT NULL").select("user_id").distinct()) as ids:
        for table in ("staging_events", "fact_songplays", "dim_users"):
            warehouse.remove(table, ids)
        with temporary_copy(_lines_about(warehouse.read("quarantine_event_lines"), ids)) as lines:
            warehouse.remove("quarantine_event_lines", lines)
    seconds = warehouse.read("dim_time").select("start_time").distinct()
    with temporary_copy(seconds.join(warehouse.read("fact_songplays"), "start_time", "left_anti")) as unused:
        warehouse.remove("dim_time", unused)
    return warehouse.row_counts().join(before, "table_name").select(
        "table_name", (F.col("rows_before") - F.col("row_count")).alias("rows_erased"), F.col("row_count").alias("rows_left")
    )


def _lines_about(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """(file_path, line_no) of raw event lines that name a listener of ``ids`` or whose listener cannot be read."""
    named = F.regexp_extract_all("line", F.lit(r'"userId"\s*:\s*("[^"]*"|[^",}\s]+(?=[,}\s]))'), F.lit(1))
    users = lines.select("file_path", "line_no", F.explode_outer(named).alias("user"))
    users = users.select("file_path", "line_no", F.btrim("user", F.lit('"')).alias("user"))
    number = F.col("user").try_cast("decimal(38,6)")
    unread = users.where(F.col("user").isNull() | (number.isNull() & ~F.col("user").isin("", "null")))
    about = users.join(ids, number == F.col("user_id"), "left_semi")
    return about.unionByName(unread).select("file_path", "line_no").distinct()


# DuckDB statement of the rows erased and left when cancelled listeners are erased after one load.
ERASE_CANCELLED_SQL = f"""
WITH kept_log AS (
  SELECT * FROM app_log WHERE user_id IS NULL OR user_id NOT IN (
    SELECT user_id FROM app_log WHERE page = 'Cancellation Confirmation' AND user_id IS NOT NULL)
)
SELECT table_name, b.row_count - a.row_count AS rows_erased, a.row_count AS rows_left
FROM ({ONE_LOAD_ROW_COUNTS_SQL}) b
JOIN ({ONE_LOAD_ROW_COUNTS_SQL.replace("app_log", "kept_log")}) a USING (table_name)
"""


def load_day(
    warehouse: Warehouse, app_log: DataFrame, song_catalog: DataFrame, day: dt.date
) -> str:
    """Add the plays of one UTC day, and the catalog, to the star tables; see ``load_days``."""
    return load_days(warehouse, app_log, song_catalog, [day])


def load_days(
    warehouse: Warehouse, app_log: DataFrame, song_catalog: DataFrame, days: list[dt.date]
) -> str:
    """Add the plays of some UTC days to the star tables, under one new load id.

    Only rows that the warehouse lacks are appended; stored rows and their ids
    never change. A fact row is known by its columns other than the id, a
    dimension row by all its columns. Rerunning days thus adds nothing, a later
    delivery adds what is new in it, and days may come in any order. Stored
    fact and time rows are read only within the days' range.
    """
    warehouse.create_tables()
    load_id = f"days-{new_load_id()}"
    lo = dt.datetime.combine(min(days), dt.time())
    hi = dt.datetime.combine(max(days), dt.time()) + dt.timedelta(days=1)
    lo_ms, hi_ms = (int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000) for t in (lo, hi))
    log = app_log.where((F.col("ts") >= lo_ms) & (F.col("ts") < hi_ms)).where(utc_day("ts").isin(days))

    def lacking(table: str, built: DataFrame, in_range: bool = False) -> DataFrame:
        """Distinct rows of ``built`` that the table has in no load."""
        key = [c for c in schemas.columns(schemas.WAREHOUSE_TABLES[table]) if c != "songplay_id"]
        stored = warehouse.spark.table(warehouse.name(table))
        if in_range:
            stored = stored.where((F.col("start_time") >= F.lit(lo)) & (F.col("start_time") < F.lit(hi)))
        new, old = built.select(*key).distinct(), stored.select(*key)
        same = reduce(and_, [new[c].eqNullSafe(old[c]) for c in key])
        return new.join(old, same, "left_anti")

    fact = lacking("fact_songplays", star.build_songplays_fact(log, song_catalog), in_range=True)
    numbered = star.assign_songplay_ids(fact, first_id=warehouse.next_songplay_id())
    new_rows = {
        "fact_songplays": numbered,
        "dim_users": lacking("dim_users", star.build_user_dim(log)),
        "dim_songs": lacking("dim_songs", star.build_song_dim(song_catalog)),
        "dim_artists": lacking("dim_artists", star.build_artist_dim(song_catalog)),
        "dim_time": lacking("dim_time", star.build_time_dim(log), in_range=True),
    }
    for table, rows in new_rows.items():
        warehouse.write_load(table, rows, load_id, new=True)
    return load_id


def refresh_star(warehouse: Warehouse) -> str:
    """Bring the star tables up to all rows staged so far, whatever load staged them. Returns the load id.

    Plays whose song was not in the catalog when they were loaded take the ids
    that a later delivery brings; their rows without ids go, unless another
    play still yields them. Rows that stay keep their songplay_id, and a second
    call changes nothing. A stopped call is finished by the next one.
    """
    events, songs = warehouse.read("staging_events"), warehouse.read("staging_songs")
    load_id = f"refresh-{new_load_id()}"
    with temporary_copy(star.build_songplays_fact(events, songs)) as wanted:
        stored = warehouse.read("fact_songplays").select(*wanted.columns)
        with temporary_copy(stored.subtract(wanted)) as outdated:
            numbered = star.assign_songplay_ids(wanted.subtract(stored), first_id=warehouse.next_songplay_id())
            warehouse.write_load("fact_songplays", numbered, load_id, new=True)
            warehouse.remove("fact_songplays", outdated)
    dimensions = {
        "dim_users": star.build_user_dim(events),
        "dim_songs": star.build_song_dim(songs),
        "dim_artists": star.build_artist_dim(songs),
        "dim_time": star.build_time_dim(events),
    }
    for table, rows in dimensions.items():
        rows = rows.select(*schemas.columns(warehouse.schema(table)))
        warehouse.write_load(table, rows.subtract(warehouse.read(table)), load_id, new=True)
    return load_id


def play_days(app_log: DataFrame) -> list[dt.date]:
    """The UTC days that hold at least one play, ascending (one small row per day)."""
    rows = (
        star.plays(app_log).select(utc_day("ts").alias("d")).distinct().orderBy("d").collect()
    )
    return [r[0] for r in rows]

