"""Which JSON lines the loaders take, and why they reject the others."""

from __future__ import annotations

import pytest
from playmart.functions.time import start_time

# Lines made up for this test.
LINES = [
    ('{"userId":"5","length":2.5}', None),
    ('{"userId":"","length":null}', None),
    ('{"registration":1.745368284651E+12}', None),
    ('{"userId":1} {"userId":2}', "malformed"),
    ('{"userId":1},{"userId":2}', "malformed"),
    ('{"userId":1} xyz', "malformed"),
    ('{"userId":1', "malformed"),
    ("[1]", "malformed"),
    ("", "malformed"),
    ('{"length":"NaN"}', "bad_number"),
    ('{"length":"Infinity"}', "bad_number"),
    ('{"length":"1d"}', "bad_number"),
    ('{"length":"1e400"}', "bad_number"),
    ('{"userId":"1.0000001"}', "bad_number"),
    ('{"itemInSession":"n/a"}', "bad_number"),
]


def _lines(spark, lines):
    return spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_path string, line_no long, line string")


def parses(df) -> int:
    """How often the plan parses a JSON text."""
    return df._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson(")


def test_times_before_the_epoch_are_truncated_towards_it(spark):
    found = spark.range(-1, 0).select(start_time("id").cast("string")).first()[0]
    assert found == "1970-01-01 00:00:00"
