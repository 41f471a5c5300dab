"""Mix text sources to target weights, in blocks of equal length.

Each source's texts are laid end to end and cut into blocks of a fixed number
of words. Every output shard draws from a multinomial distribution how many
blocks it takes from each source, by what the sources still owe to the mix.
A source hands out its blocks in the order of a pseudorandom permutation of
their numbers, and starts the next permutation when all have been used. Slots
and blocks are then joined by number.

Weights are shares of all words. No source is repeated more than ``max_repeats``
times; what it cannot give is shared among the others by weight. All draws
depend on the seed alone. A null source is a source of its own, a null text has
no words, and an empty table gives an empty mix.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from playmart.llm.frames import free_name
from playmart.session import cut_lineage

#: What names a block of the mix.
BLOCK = ("shard", "source_number", "slot")
WORD = r"[^\x20\x09-\x0D]+"


def repeating_weights(sources: Sequence[str | None]) -> list[float]:
    """1, 2, 3 and again from 1, over the sources in the order given."""
    return [float(1 + i % 3) for i in range(len(sources))]


def targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: int) -> list[float]:
    """Words to take from each source, which together make up all words."""
    size, weight = np.array(sizes, float), np.array(weights, float)
    found, full = np.zeros(len(size)), np.zeros(len(size), bool)
    while not full.all():
        rest = size.sum() - (max_repeats * size[full]).sum()
        found = np.where(full, max_repeats * size, rest * weight / weight[~full].sum())
        over = ~full & (found > max_repeats * size)
        if not over.any():
            break
        full |= over
    return found.tolist()


def draw_counts(slots: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Slots that each output shard (row) takes from each source (column); columns add up to ``slots``."""
    owed, random = np.array(slots, np.int64), np.random.default_rng(seed)
    drawn = np.zeros((shards, len(owed)), np.int64)
    for i in range(shards):
        wanted = int(owed.sum()) // (shards - i)
        while wanted:
            part = np.minimum(random.multinomial(wanted, owed / owed.sum()), owed)
            drawn[i] += part
            owed -= part
            wanted -= int(part.sum())
    return drawn


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each ``index`` in a pseudorandom permutation of 0 .. size - 1, one for each ``key``.

    A Feistel network permutes the next power of four; values beyond the size go round again.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    found, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = found[todo] >> h, found[todo] & m
        for step in range(4):
            mixed = (right + k * np.uint64(4) + np.uint64(step + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        found[todo] = (left << h) | right
        todo = todo[found[todo] >= size[todo].astype(np.uint64)]
    return found.astype(np.int64)


def mix_sources(
    documents: DataFrame,
    source: str = "source",
    text: str = "text",
    weights: Callable[[Sequence[str | None]], Sequence[float]] = repeating_weights,
    shards: int = 24,
    block_words: int = 256,
    max_repeats: int = 3,
    seed: int = 7,
    words: str | None = None,
) -> tuple[DataFrame, DataFrame, str]:
    """The documents in order, the pieces of them that the mix takes, and the column that links both.

    The first frame has the columns of ``documents`` with ``size``, ``source_size``
    and ``target``. The second has one row for each piece taken: the link, the
    output ``shard``, the number of its source and the ``slot`` in the source's
    order, which name the block, ``at``, the piece's place there, and its
    ``first_word`` and ``n_words``. ``weights`` gets the sources by code point,
    null last; their sizes are collected, one row for each source. ``words``
    may name a column that already holds the number of words.
    """
    spark = documents.sparkSession
    link, key = free_name(documents, "link"), free_name(documents, "source_key")
    size = F.coalesce(F.col(words) if words else F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    stored = cut_lineage(
        documents.drop("size", "source_size", "target")
        .withColumn("size", size)
        .sortWithinPartitions(source)
        .withColumn(link, F.monotonically_increasing_id())
    )
    totals = [tuple(r) for r in stored.groupBy(source).agg(F.sum("size")).collect()]
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in totals]
    wanted = targets(sizes, weights([r[0] for r in totals]), max_repeats)
    kind = documents.schema[source].dataType.simpleString()
    table = F.broadcast(
        spark.createDataFrame(
            [(r[0], i, int(r[1]), float(t)) for i, (r, t) in enumerate(zip(totals, wanted))],
            f"name {kind}, {key} int, source_size long, target double",
        )
    )
    stored = stored.join(table, stored[source].eqNullSafe(table["name"])).drop("name")

    # Where each document begins in its source: partitions in order, then rows in order.
    part = F.shiftright(link, 33)
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(key, "part").orderBy(link).rowsBetween(Window.unboundedPreceding, -1)
    spans = stored.where("size > 0").select(link, key, "size", part.alias("part"))
    parts = spans.groupBy(key, "part").agg(F.sum("size").alias("n"))
    parts = parts.select(key, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    start = F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    spans = spans.join(parts, [key, "part"]).select(link, key, "size", start.alias("start"))
    end, length = F.col("start") + F.col("size"), F.lit(block_words).cast("long")
    blocks = F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))
    first = F.greatest("start", F.col("block") * length)
    pieces = spans.withColumn("block", F.explode(blocks)).select(
        link, key, "block",
        (first - F.col("start")).alias("first_word"),
        (first - F.col("block") * length).alias("at"),
        (F.least(end, (F.col("block") + 1) * length) - first).alias("n"),
    )

    slots = _slots(spark, sizes, wanted, shards, block_words, seed).withColumnRenamed("source_key", key)
    taken = F.least("n", F.col("length") - F.col("at"))
    used = (
        pieces.join(slots, [key, "block"])
        .select(link, "shard", F.col(key).alias("source_number"), "slot", "at", "first_word", taken.alias("n_words"))
        .where("n_words > 0")
    )
    return stored.drop(key), used, link


def _slots(spark, sizes: list[int], wanted: list[float], shards: int, block_words: int, seed: int) -> DataFrame:
    """One row per slot of the mix: (source_key, shard, slot, block, length).

    ``length`` is the number of the block's words that count; only a source's
    last slot is cut short, where its target ends.
    """
    words = [round(t) for t in wanted]
    per_round = [-(-s // block_words) for s in sizes]
    count = [w // s * n + -(-(w % s) // block_words) if s else 0 for w, s, n in zip(words, sizes, per_round)]
    drawn = draw_counts(count, shards, seed)
    begins = np.cumsum(drawn, axis=0) - drawn
    runs = [
        (k, i, int(begins[i, k]), int(drawn[i, k]), count[k], words[k] % sizes[k], sizes[k])
        for i, k in zip(*(x.tolist() for x in np.nonzero(drawn)))
    ]
    fields = "source_key int, shard int, begin long, n long, n_slots long, over long, size long"

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            full = (b["size"] // block_words).to_numpy()
            n = -(-b["size"] // block_words).to_numpy()
            again, at = np.divmod(b["slot"].to_numpy(), n)
            key = (b["source_key"].to_numpy() * 1_000 + again) * 1_000 + seed
            # A source's last block may be short; it comes last in every round.
            block = np.where(at < full, permuted(np.minimum(at, np.maximum(full - 1, 0)), np.maximum(full, 1), key), full)
            last = (b["slot"] == b["n_slots"] - 1) & (b["over"] > 0)
            length = np.where(last, b["over"] - at * block_words, block_words)
            yield pd.DataFrame({"source_key": b["source_key"], "shard": b["shard"], "slot": b["slot"], "block": block, "length": length})

    # Long runs are cut, so that one row never unfolds into more than a million slots.
    most = 1_000_000
    runs = [
        (k, i, begin + at, min(most, n - at), *rest) for k, i, begin, n, *rest in runs for at in range(0, n, most)
    ]
    return (
        spark.createDataFrame(runs, fields)
        .withColumn("slot", F.explode(F.sequence(F.col("begin"), F.col("begin") + F.col("n") - 1)))
        .select("source_key", "shard", "slot", "n_slots", "over", "size")
        .mapInPandas(place, "source_key int, shard int, slot long, block long, length long")
    )


def taken_words(documents: DataFrame, doc_id: str = "doc_id", **settings) -> DataFrame:
    """One row per document: (doc_id, size, source_size, target, taken); words taken twice count twice."""
    stored, used, link = mix_sources(documents, **settings)
    sums = used.groupBy(link).agg(F.sum("n_words").alias("taken"))
    return stored.join(sums, link, "left").select(
        F.col(doc_id).alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_blocks(documents: DataFrame, text: str = "text", **settings) -> DataFrame:
    """The mix itself, one row per block: the columns of ``documents``, ``shard``, ``source_number`` and ``slot``.

    A block's text is its pieces in order, joined by a line feed; every block but
    a source's last has ``block_words`` words. Its other columns are those of the
    document that gave most of its words, the first such one.
    """
    stored, used, link = mix_sources(documents, text=text, **settings)
    word = re.compile(WORD)

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series, pieces: pd.Series) -> pd.Series:
        found = []
        for value, wanted in zip(texts, pieces):
            starts = [m.start() for m in word.finditer(value)] + [len(value)]
            found.append([value[starts[p["first_word"]] : starts[p["first_word"] + p["n_words"]]].rstrip() for p in wanted])
        return pd.Series(found)

    taken = F.struct("first_word", "n_words", "shard", "source_number", "slot", "at")
    lists = used.groupBy(link).agg(F.collect_list(taken).alias("pieces"))
    carried = F.struct(*[c for c in documents.columns if c != text])
    rows = stored.select(link, F.col(text).alias("text"), carried.alias("row")).join(lists, link)
    pieces = rows.withColumn("texts", cut("text", "pieces")).select("row", F.explode(F.arrays_zip("pieces", "texts")).alias("p"))
    piece = pieces.select("row", "p.pieces.*", F.col("p.texts").alias("text"))
    blocks = piece.groupBy("shard", "source_number", "slot").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda x: x["text"]), "\n").alias("text"),
        F.max_by("row", F.struct("n_words", -F.col("at"))).alias("row"),
    )
    columns = [F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns if c not in BLOCK]
    return blocks.select(*columns, *BLOCK)
