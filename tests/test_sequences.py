"""The bucketed previous-row helpers give the same answer for any bucket size."""

from __future__ import annotations

import os

import pytest
from compare import rows_of_spark
from inputs import DATA_ROOT
from pyspark.sql import functions as F

from playmart.operators.sequences import time_bucket, with_previous, with_run_start
from playmart.sources import tables


@pytest.mark.parametrize("bucket_ms", [60_000, 86_400_000, 10 ** 15])
def test_previous_row_and_run_start_ignore_bucket_size(spark, bucket_ms):
    log = tables.app_log(spark, os.path.join(DATA_ROOT, "odd"))
    events = log.where("user_id is not null").select("user_id", "ts", "level").distinct()
    hour = with_previous(events, ["user_id"], ["ts", "level"], ["level", "ts"], time_bucket("ts"))
    other = with_previous(events, ["user_id"], ["ts", "level"], ["level", "ts"], time_bucket("ts", bucket_ms))
    assert rows_of_spark(hour) == rows_of_spark(other)
    starts = ~F.col("has_prev") | ((F.col("ts") - F.col("prev_ts")) > 1_800_000)
    a = with_run_start(hour, ["user_id"], "ts", starts, time_bucket("ts"))
    b = with_run_start(other, ["user_id"], "ts", starts, time_bucket("ts", bucket_ms))
    assert rows_of_spark(a) == rows_of_spark(b)
