"""The event log stored so that lookups by listener or by time read few files.

Parquet files are skipped by the least and greatest value of a column in them,
so a log sorted by time alone is read whole to find one listener. Here rows are
sorted along a curve that takes turns between both: each file holds a narrow
range of listeners and a narrow span of time. Of n files, a lookup by either
reads about the square root of n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges per column are two to the power of this; ranges that fill several files are split further.
BITS = 6


def _range_number(value: Column, bounds: list[float]) -> Column:
    """How many of ``bounds`` are at most ``value``; NULL counts as smallest."""

    def search(first: int, last: int) -> Column:
        if first == last:
            return F.lit(first)
        middle = (first + last) // 2
        return F.when(value >= bounds[middle], search(middle + 1, last)).otherwise(search(first, middle))

    return F.when(value.isNull(), F.lit(0)).otherwise(search(0, len(bounds)))


def write_lookup_layout(events: DataFrame, location: str, rows_per_file: int = 4_000_000) -> DataFrame:
    """Write ``events`` under ``location``, in files of about ``rows_per_file`` rows, and return the stored log.

    Ranges hold about equally many rows, by approximate quantiles, so a very busy
    listener has ranges of their own, split by time.
    """
    files = max(1, -(-events.count() // rows_per_file))
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    users, times = events.approxQuantile(["user_id", "ts"], shares, 0.002)
    user, time = _range_number(F.col("user_id"), users), _range_number(F.col("ts"), times)
    placed = events.withColumn("_user", user).withColumn("_time", time)
    curve = F.lit(0)
    for bit in range(BITS):
        for column, turn in (("_user", 1), ("_time", 0)):
            curve = curve + F.shiftleft(F.shiftright(column, bit).bitwiseAND(1), 2 * bit + turn)
    (
        placed.withColumn("_curve", curve)
        .repartitionByRange(files, "_curve", "user_id", "ts")
        .sortWithinPartitions("user_id", "ts")
        .drop("_user", "_time", "_curve")
        .write.parquet(location)
    )
    return events.sparkSession.read.schema(events.schema).parquet(location)
