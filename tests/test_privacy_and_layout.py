"""The pseudonymous copy of the warehouse, and the event log laid out for lookups."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F

from inputs import MEDIUM
from playmart.plans import pseudonyms
from playmart.session import scratch_dir
from playmart.sources import layout, tables


def test_the_secret_is_made_once_and_long_ones_work(spark):
    folder = scratch_dir(spark, "secret")
    assert pseudonyms.shared_secret(spark, folder) == pseudonyms.shared_secret(spark, folder)
    long = b"x" * 100
    found = spark.range(7, 8).select(pseudonyms.user_code(F.col("id"), long)).first()[0]
    assert found == hmac.new(long, b"7", hashlib.sha256).hexdigest()


def test_lookups_read_few_files(spark):
    log = tables.app_log(spark, MEDIUM)
    stored = layout.write_lookup_layout(log, scratch_dir(spark, "layout"), rows_per_file=250)
    assert stored.exceptAll(log).count() == 0 and stored.count() == log.count()
    files = stored.groupBy(F.input_file_name()).agg(
        F.min("user_id").alias("u0"), F.max("user_id").alias("u1"), F.min("ts").alias("t0"), F.max("ts").alias("t1")
    ).collect()
    assert len(files) > 80
    users = [r[0] for r in log.where("user_id != 7").select("user_id").distinct().collect()]
    hit = sum(f["u0"] is not None and f["u0"] <= u <= f["u1"] for u in users for f in files) / len(users)
    first, last = min(f["t0"] for f in files), max(f["t1"] for f in files)
    moments = [first + (last - first) * i // 50 for i in range(50)]
    during = sum(f["t0"] <= t <= f["t1"] for t in moments for f in files) / len(moments)
    assert hit < len(files) / 4 and during < len(files) / 4
