"""Ordered per-key logic (previous event, running session start) without hot tasks.

A plain ``Window.partitionBy(user_id).orderBy(ts)`` puts all events of one
listener on one task; a single listener can hold a large share of the log.
These helpers instead window over (key, time bucket): rows are compared
with their predecessor inside the bucket, and the first row of a bucket
takes the last row of the key's previous non-empty bucket from a small
per-(key, bucket) summary. The summary has one row per bucket, so even the
busiest key only sorts a few thousand summary rows there.

The bucket must be monotone in the order (``floor(ts / bucket_ms)`` when the
order starts with ``ts``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000


def time_bucket(ts: str = "ts", bucket_ms: int = DEFAULT_BUCKET_MS) -> Column:
    return F.floor(F.col(ts) / bucket_ms)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry`` and ``has_prev``.

    ``prev_<c>`` holds the value of ``c`` on the previous row of the same
    key in ``order`` (ascending, NULLs first). ``has_prev`` is false only for
    the key's first row, so a previous row whose carried values are NULL is
    still told apart from no previous row.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    inside = b.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry],
    )
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"c_{c}") for c in carry])
    last = b.groupBy(*keys, "_bucket").agg(F.max(packed).alias("_last"))
    wk = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(wk).alias("_before"))
    joined = inside.join(carried, [*keys, "_bucket"], "left")
    first_in_bucket = F.col("_rn") == 1
    return joined.select(
        *[F.col(c) for c in df.columns],
        (~first_in_bucket | F.col("_before").isNotNull()).alias("has_prev"),
        *[
            F.when(first_in_bucket, F.col("_before")[f"c_{c}"])
            .otherwise(F.col(f"_lag_{c}"))
            .alias(f"prev_{c}")
            for c in carry
        ],
    )


def with_run_start(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    starts: Column,
    bucket: Column,
    out: str = "run_start",
) -> DataFrame:
    """Add ``out``: the ``ts`` of the latest row at or before this one where ``starts`` holds.

    Rows are ordered by ``ts`` per key; rows with equal ``ts`` see each
    other's starts. Used to label sessions by their first event once the
    rows that open a session are flagged.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket).withColumn("_start_ts", F.when(starts, F.col(ts)))
    w = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(ts)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inside = b.withColumn("_run", F.max("_start_ts").over(w))
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.max("_start_ts").alias("_bucket_start"))
    wk = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *keys, "_bucket", F.max("_bucket_start").over(wk).alias("_carried")
    )
    joined = inside.join(carried, [*keys, "_bucket"], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("_run"), F.col("_carried")).alias(out),
    )
