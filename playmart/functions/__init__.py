"""Column expressions shared by the operators."""

from playmart.functions.text import match_key, platform
from playmart.functions.time import (
    calendar_parts,
    event_time,
    start_time,
    sunday_weekday,
    utc_day,
    utc_hour_of_day,
    week_monday,
)

__all__ = [
    "calendar_parts",
    "event_time",
    "match_key",
    "platform",
    "start_time",
    "sunday_weekday",
    "utc_day",
    "utc_hour_of_day",
    "week_monday",
]
