"""A copy of the warehouse that does not tell who the listeners are.

Each user id becomes a code: its HMAC-SHA-256 under a secret that stays outside
the copy. Codes are the same in every table and in every copy made with the same
secret, and without it they cannot be found by trying out user ids. Names and
user agents are left out. Everything else stays, row for row.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans.warehouse import STAR_TABLES, Warehouse

PERSONAL = ("first_name", "last_name", "user_agent")
BLOCK = 64


def user_code(user_id: Column, secret: bytes) -> Column:
    """The code of a user id, 64 hex digits; NULL for NULL."""
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK else secret).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, user_id.cast("string").cast("binary")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)


def shared_secret(spark: SparkSession, folder: str) -> bytes:
    """The secret kept in ``folder``; a new one is made where there is none."""
    try:
        return spark.read.text(folder).first()[0].encode()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    made = secrets.token_hex(32)
    spark.createDataFrame([(made,)], "value string").coalesce(1).write.text(folder)
    return made.encode()


def copy_without_listeners(warehouse: Warehouse, location: str, secret: bytes) -> dict[str, DataFrame]:
    """Write the five star tables under ``location`` with ``user_code`` in place of ``user_id``, and return them."""
    copies = {}
    for table in STAR_TABLES:
        rows = warehouse.read(table)
        columns = [
            user_code(F.col(c), secret).alias("user_code") if c == "user_id"
            else F.lit(None).cast("string").alias(c) if c in PERSONAL
            else F.col(c)
            for c in rows.columns
        ]
        rows.select(*columns).write.parquet(f"{location.rstrip('/')}/{table}")
        copies[table] = warehouse.spark.read.parquet(f"{location.rstrip('/')}/{table}")
    return copies
