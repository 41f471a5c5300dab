"""How listeners move through the app and how long they stay subscribed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UPGRADE_PAGES = ("NextSong", "Upgrade", "Submit Upgrade")
DAY_MS = 86_400_000


def page_funnel(app_log: DataFrame, pages: Sequence[str] = UPGRADE_PAGES, limit_ms: int = DAY_MS) -> DataFrame:
    """Listeners who visit the first 1, 2, ... of ``pages`` in order within ``limit_ms``: (step, page, listeners).

    Each visit must be later than the one before; other events may lie between,
    and any visit to the first page may be the start. For every visit the latest
    start that leads to it is carried along, which is enough, since a later start
    reaches whatever an earlier one does. A chain lies in two neighbouring spans
    of the limit's length, so a listener's events are looked at two spans at a
    time, and one busy listener is spread over many tasks.
    """
    visits = app_log.where(F.col("user_id").isNotNull() & F.col("page").isin(*pages)).select("user_id", "page", "ts").distinct()
    span = F.floor(F.col("ts") / limit_ms)
    steps = visits.withColumn("span", F.explode(F.array(span, span + 1)))
    earlier = Window.partitionBy("user_id", "span").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("start1", F.when(F.col("page") == pages[0], F.col("ts")))
    for n, page in enumerate(pages[1:], 2):
        start = F.max(f"start{n - 1}").over(earlier)
        steps = steps.withColumn("before", start).withColumn(
            f"start{n}", F.when((F.col("page") == page) & (F.col("ts") - F.col("before") <= limit_ms), F.col("before"))
        )
    reached = F.array(*[F.when(F.col(f"start{n}").isNotNull(), F.lit(n)) for n in range(1, len(pages) + 1)])
    furthest = steps.groupBy("user_id").agg(F.max(F.array_max(reached)).alias("furthest"))
    counts = furthest.groupBy("furthest").agg(F.count(F.lit(1)).alias("n"))
    listed = app_log.sparkSession.createDataFrame(list(enumerate(pages, 1)), "step int, page string")
    return (
        listed.join(counts, F.col("furthest") >= F.col("step"), "left")
        .groupBy("step", "page")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("listeners"))
    )


PAGE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, page, ts FROM app_log WHERE user_id IS NOT NULL),
a AS (SELECT * FROM e WHERE page = 'NextSong'),
b AS (
  SELECT e.user_id, e.ts, max(a.ts) AS started FROM e JOIN a ON a.user_id = e.user_id AND a.ts < e.ts AND e.ts - a.ts <= 86400000
  WHERE e.page = 'Upgrade' GROUP BY ALL),
c AS (
  SELECT e.user_id FROM e JOIN b ON b.user_id = e.user_id AND b.ts < e.ts AND e.ts - b.started <= 86400000
  WHERE e.page = 'Submit Upgrade')
SELECT 1 AS step, 'NextSong' AS page, count(DISTINCT user_id) AS listeners FROM a
UNION ALL SELECT 2, 'Upgrade', count(DISTINCT user_id) FROM b
UNION ALL SELECT 3, 'Submit Upgrade', count(DISTINCT user_id) FROM c
"""


def cancellation_survival(app_log: DataFrame) -> DataFrame:
    """Share of listeners still subscribed by days since sign-up, per level at entry.

    A Kaplan-Meier estimate: listeners count as at risk from their first event
    in the log to their cancellation or last event, so those who are still active
    lower nothing, and those who joined before the log are not taken for new.
    Listeners are reduced to a row each, then to changes per day of tenure.
    """
    known = app_log.where(F.col("user_id").isNotNull() & F.col("registration").isNotNull())
    cancelled_at = F.min(F.when(F.col("page") == "Cancellation Confirmation", F.col("ts")))
    listeners = known.groupBy("user_id").agg(
        F.min("registration").alias("signed_up"),
        F.min(F.struct("ts", "level")).alias("entry"),
        cancelled_at.alias("cancelled_at"),
        F.max("ts").alias("latest"),
    )

    def tenure(ts):
        return F.floor((ts - F.col("signed_up")) / DAY_MS).cast("int")

    spans = listeners.select(
        F.col("entry.level").alias("start_level"),
        tenure(F.col("entry.ts")).alias("first"),
        tenure(F.coalesce("cancelled_at", "latest")).alias("last"),
        F.col("cancelled_at").isNotNull().cast("long").alias("gone"),
    ).where("first <= last")
    def change(day, joined: int, gone):
        return F.struct(day.alias("day"), F.lit(joined).alias("joined"), gone.cast("long").alias("gone"))

    first, last = F.col("first"), F.col("last")
    each = F.array(change(first, 1, F.lit(0)), change(last, 0, F.col("gone")), change(last + 1, -1, F.lit(0)))
    changes = spans.select("start_level", F.explode(each).alias("c"))
    daily = changes.groupBy("start_level", "c.day").agg(F.sum("c.joined").alias("joined"), F.sum("c.gone").alias("gone"))
    # One row per level and day of tenure: a few thousand, however many listeners there are.
    order = Window.partitionBy("start_level").orderBy("day")
    risk = daily.select(
        "start_level", "day", "gone", F.sum("joined").over(order).alias("at_risk"), F.lead("day").over(order).alias("next")
    ).where("at_risk > 0")
    filled = risk.select("start_level", "day", "gone", "at_risk", F.explode(F.expr("sequence(day, next - 1)")).alias("tenure_days"))
    filled = filled.withColumn("cancelled", F.when(F.col("tenure_days") == F.col("day"), F.col("gone")).otherwise(0))
    left = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(Window.partitionBy("start_level").orderBy("tenure_days"))
    return filled.select("start_level", "tenure_days", "at_risk", "cancelled", left.alias("survival"))


CANCELLATION_SURVIVAL_SQL = """
WITH u AS (
  SELECT user_id, min(registration) AS signed_up, min(ts) AS entry, max(ts) AS latest,
    min(ts) FILTER (page = 'Cancellation Confirmation') AS cancelled_at, min({'ts': ts, 'level': level}).level AS start_level
  FROM app_log WHERE user_id IS NOT NULL AND registration IS NOT NULL GROUP BY user_id),
t AS (
  SELECT start_level, CAST(floor((entry - signed_up) / 86400000) AS INTEGER) AS a,
    CAST(floor((coalesce(cancelled_at, latest) - signed_up) / 86400000) AS INTEGER) AS b, cancelled_at IS NOT NULL AS gone
  FROM u),
d AS (SELECT start_level, unnest(range(min(a), max(b) + 1))::INTEGER AS tenure_days FROM t GROUP BY start_level),
r AS (
  SELECT start_level, tenure_days, count(*) AS at_risk, count(*) FILTER (gone AND b = tenure_days) AS cancelled
  FROM d JOIN t USING (start_level) WHERE a <= tenure_days AND b >= tenure_days GROUP BY ALL)
SELECT start_level, tenure_days, at_risk, cancelled,
  product(1 - cancelled / at_risk) OVER (PARTITION BY start_level ORDER BY tenure_days) AS survival
FROM r
"""
