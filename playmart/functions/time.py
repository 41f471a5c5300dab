"""Time expressions over epoch-millisecond ``ts`` columns.

All results are zone-less (``timestamp_ntz`` or ``date``) and computed from
the epoch offset itself, so they never depend on the session time zone.
Integer arithmetic keeps them inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def start_time(ts: str | Column = "ts") -> Column:
    """Whole second in which an event began: ``ts div 1000`` seconds after the epoch.

    Milliseconds are dropped (truncation, as integer division does) before
    any dedup, so two plays in the same second collapse.
    """
    return F.timestamp_add("SECOND", F.call_function("div", _c(ts), F.lit(1000)), F.expr(_EPOCH))


def event_time(ts: str | Column = "ts") -> Column:
    """Zone-less timestamp of ``ts`` at millisecond precision."""
    return F.timestamp_add("MILLISECOND", _c(ts), F.expr(_EPOCH))


def utc_day(ts: str | Column = "ts") -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_c(ts) / MS_PER_DAY).cast("int"))


def utc_hour_of_day(ts: str | Column = "ts") -> Column:
    """Hour of the UTC day (0-23) of an epoch-millisecond value."""
    return F.pmod(F.floor(_c(ts) / MS_PER_HOUR), F.lit(24)).cast("int")


def sunday_weekday(t: str | Column) -> Column:
    """Day of week with 0 = Sunday through 6 = Saturday (Spark's dayofweek is 1-based)."""
    return (F.dayofweek(_c(t)) - 1).cast("int")


def week_monday(d: str | Column) -> Column:
    """Monday of the ISO week holding date ``d``."""
    d = _c(d)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)).cast("int"))


def calendar_parts(t: str | Column = "start_time") -> dict[str, Column]:
    """hour, day, week (ISO 8601), month, year (calendar) and weekday (0 = Sunday)."""
    t = _c(t)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "week": F.weekofyear(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "weekday": sunday_weekday(t),
    }
