"""Approximate answers in bounded memory: distinct counts, quantiles, heavy hitters, samples.

* Distinct counts use Spark's HLL sketches (``hll_sketch_agg``); per-group
  sketches are binary values that merge with ``hll_union_agg``, so sketches
  built over any split of the input combine to the same estimate bound.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary per
  partition, merged), which returns values that occur in the data.
* Heavy hitters use Misra-Gries summaries: each partition keeps at most
  ``k`` counters while streaming its Arrow batches; summaries are then
  summed per key. Estimates are upper bounds that exceed the true count by
  at most N / (k + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import utc_day, utc_hour_of_day
from playmart.operators.star import PLAY_PAGE
from playmart.session import cut_lineage

DEFAULT_LG_K = 14  # 2^14 HLL buckets: about 0.8 % relative standard error


def _plays(app_log: DataFrame) -> DataFrame:
    return app_log.where(F.col("page") == PLAY_PAGE)


def daily_listener_sketches(app_log: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One HLL sketch of distinct listeners per UTC day of plays: (day, sketch)."""
    plays = _plays(app_log).where(F.col("user_id").isNotNull())
    return plays.groupBy(utc_day("ts").alias("day")).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch")
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Estimates from (day, sketch) rows built over any split of the plays."""
    return sketches.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("est_listeners")
    )


def approx_daily_listeners(app_log: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct listeners per UTC day of plays."""
    return daily_listener_sketches(app_log, lg_k).select(
        "day", F.hll_sketch_estimate("sketch").alias("est_listeners")
    )


def approx_distinct_songs_per_listener(app_log: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct (song, artist) pairs per listener; a NULL artist is a value."""
    plays = _plays(app_log).where(F.col("user_id").isNotNull() & F.col("song").isNotNull())
    pair = F.xxhash64("song", "artist", F.col("artist").isNull())
    return plays.groupBy("user_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_k)).alias("est_songs")
    )


def approx_play_length_quantiles(app_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of play length per level (rank error 1 / accuracy)."""
    plays = _plays(app_log).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return plays.groupBy("level").agg(q.alias("_q")).select(
        "level",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def sampled_plays_by_hour(app_log: DataFrame, fraction: float = 0.01, seed: int = 20251201) -> DataFrame:
    """Plays per UTC hour of day estimated from a seeded Bernoulli sample of the log."""
    kept = app_log.sample(withReplacement=False, fraction=fraction, seed=seed)
    return (
        _plays(kept)
        .groupBy(utc_hour_of_day("ts").alias("hour"))
        .agg((F.count(F.lit(1)) * F.lit(int(round(1 / fraction)))).cast("bigint").alias("est_plays"))
    )


_SUMMARY_SCHEMA = "song string, artist string, cnt long, rows_seen long, decrement long, is_total boolean"


def _misra_gries(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[tuple, int] = {}
        seen = 0
        decrement = 0
        for pdf in batches:
            seen += len(pdf)
            sizes = pdf.groupby(["song", "artist"], sort=False, dropna=False).size()
            for key, c in sizes.items():
                counters[key] = counters.get(key, 0) + int(c)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                decrement += cut
                counters = {key: c - cut for key, c in counters.items() if c > cut}
        rows = [
            (song, None if pd.isna(artist) else artist, c, 0, 0, False)
            for (song, artist), c in counters.items()
        ]
        rows.append((None, None, 0, seen, decrement, True))
        yield pd.DataFrame(rows, columns=["song", "artist", "cnt", "rows_seen", "decrement", "is_total"])

    return run


def approx_heavy_hitter_songs(
    app_log: DataFrame, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """(song, artist) pairs holding at least ``share`` of plays, with upper-bound counts.

    Every pair with at least share * N plays is returned, none with fewer
    than (share - error) * N, and est_plays lies in [true, true + error * N].
    Each task keeps k = ceil(1 / error) counters; only those summaries
    (at most k + 1 rows per partition) are shuffled.
    """
    k = int(-(-1 // error))
    plays = _plays(app_log).where(F.col("song").isNotNull()).select("song", "artist")
    summaries = plays.mapInPandas(_misra_gries(k), _SUMMARY_SCHEMA)
    # Summaries are tiny (at most k + 1 rows per partition) and are read
    # twice, for the totals and for the per-pair sums.
    summaries = summaries.persist()
    totals = summaries.where("is_total").agg(
        F.sum("rows_seen").alias("n"), F.sum("decrement").alias("d")
    ).first()
    n, d = int(totals["n"] or 0), int(totals["d"] or 0)
    per_pair = summaries.where(~F.col("is_total")).groupBy("song", "artist").agg(
        (F.sum("cnt") + F.lit(d)).alias("est_plays")
    )
    out = cut_lineage(
        per_pair.where(F.col("est_plays") >= F.lit(share * n)).select(
            "song", "artist", F.col("est_plays").cast("bigint")
        )
    )
    summaries.unpersist()
    return out
