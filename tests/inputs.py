"""The input folders that tests read, and DuckDB views of them.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01 and sf0.1
input folders.
"""

from __future__ import annotations

import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
MEDIUM = os.path.join(DATA_ROOT, "sf0.01")
INPUT_TABLES = ["app_log", "song_catalog", "log_json", "song_json", "chart_upserts"]


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
