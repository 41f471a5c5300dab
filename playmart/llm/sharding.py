"""Deal records to weighted shards by rendezvous hashing, and number them in each shard.

Every shard draws a number for a record's key, and the shard with the best
draw takes the record. A new shard only takes the records on which it beats
all others, so every other record stays where it is. The draws depend on
nothing but the key and the shard's number and weight.

Null keys count as one more key. Records with equal keys always share a shard.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from playmart.llm.frames import free_name, put_column
from playmart.session import cut_lineage


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to; shard ``i`` gets a share ``weights[i]`` of the keys.

    With u uniform in (0, 1), -ln(u) / weight is an exponential draw, and the
    smallest of several such draws falls to each shard in proportion to its weight.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    shards = F.array(
        *[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)]
    )

    def draw(s: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, s["shard"]), 11)
        u = (bits.cast("double") + 0.5) / F.lit(float(1 << 53))
        return F.struct((-F.log(u) / s["weight"]).alias("draw"), s["shard"].alias("shard"))

    return F.array_min(F.transform(shards, draw))["shard"]


def assign_shards(
    records: DataFrame,
    key: str,
    weights: Sequence[float],
    shard: str = "shard",
    slot: str = "slot",
) -> DataFrame:
    """``records`` with their shard and their slot in it; slots run from 0 without gaps.

    Columns that already have these names are replaced. The records are not
    shuffled: each partition is sorted by shard and written to the checkpoint
    folder with its row positions, and one count per partition and shard then
    gives every run of rows its first slot.
    """
    placed = put_column(records, shard, rendezvous_shard(records[key], weights))
    at = free_name(placed, "at")
    part = free_name(placed, "part")
    numbered = cut_lineage(
        placed.sortWithinPartitions(shard).withColumn(at, F.monotonically_increasing_id())
    ).withColumn(part, F.shiftright(at, 33))
    earlier = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    first, before = free_name(numbered, "first"), free_name(numbered, "before")
    runs = (
        numbered.groupBy(shard, part)
        .agg(F.min(at).alias(first), F.count(F.lit(1)).alias("n"))
        .withColumn(before, F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .drop("n")
    )
    found = numbered.join(runs, [shard, part])
    kept = [c for c in placed.columns if c.lower() != slot.lower()]
    return found.select(*kept, (F.col(at) - F.col(first) + F.col(before)).alias(slot))


def write_shards(sharded: DataFrame, path: str, shard: str = "shard", slot: str = "slot") -> None:
    """Write one folder per shard under ``path``, its files sorted by slot."""
    sharded.sortWithinPartitions(shard, slot).write.partitionBy(shard).parquet(path)
