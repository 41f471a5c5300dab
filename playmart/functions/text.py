"""Text expressions: forgiving comparison keys and user-agent platforms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _normalize_batch(s: pd.Series) -> pd.Series:
    # Spark has no Unicode normal-form function, so this one helper runs in
    # Python, Arrow-batched. NFC first, then outer white space, then case.
    return s.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower(),
        na_action="ignore",
    )


def match_key(c: str | Column) -> Column:
    """Comparison key that ignores case, outer white space and Unicode form.

    Inner white space, punctuation and accents are kept. NULL stays NULL so
    that it never matches anything in an equi-join.
    """
    return _normalize_batch(F.col(c) if isinstance(c, str) else c)


# Platform rules, first match wins; case-sensitive substring tests on the
# user agent, evaluated in this order.
PLATFORM_RULES = [
    ("iPhone", "iOS"),
    ("Android", "Android"),
    ("Windows", "Windows"),
    ("Macintosh", "macOS"),
    ("Linux", "Linux"),
]


def platform(user_agent: str | Column = "user_agent") -> Column:
    """Client platform derived from a user agent; NULL agent gives NULL."""
    ua = F.col(user_agent) if isinstance(user_agent, str) else user_agent
    expr = F.when(ua.isNull(), F.lit(None).cast("string"))
    for needle, name in PLATFORM_RULES:
        expr = expr.when(ua.contains(needle), F.lit(name))
    return expr.otherwise(F.lit("other"))
