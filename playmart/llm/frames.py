"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window, functions as F

from playmart.session import cut_lineage

#: Rows up to which a joined side counts as small. At a few dozen bytes a row
#: this stays far below an executor's memory.
BROADCAST_ROWS = 1_000_000


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def put_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with ``value`` as its column ``name``; a column of that name in any case is replaced."""
    return df.select(*[df[c] for c in df.columns if c.lower() != name.lower()], value.alias(name))


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``rows`` rows, else unchanged.

    ``df`` is counted, so pass a table or a checkpointed frame.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


@cache
def _compositions() -> list[str]:
    """Letters with combining marks as they may be written, each followed by its single character; longest first."""
    found = set()
    for letter in map(chr, range(0x3100)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and unicodedata.normalize("NFC", letter) == letter:
            for order in permutations(marks):
                for k in range(len(order)):
                    written = unicodedata.normalize("NFC", base + "".join(order[:k])) + "".join(order[k:])
                    if unicodedata.normalize("NFC", written) == letter:
                        found.add(written + letter)
    return sorted(found, key=lambda pair: (-len(pair), pair))


def compose(text: Column) -> Column:
    """Text with letters and their combining marks as single characters, as in Unicode form NFC.

    Korean syllables written as separate letters, and marks in an unusual order
    on letters that have no single character, stay as they are.
    """
    marks = "".join(sorted({pair[-2] for pair in _compositions()}))
    pairs = F.split(F.lit(" ".join(_compositions())), " ")
    composed = F.aggregate(
        pairs, text, lambda done, pair: F.replace(done, F.left(pair, F.char_length(pair) - 1), F.right(pair, F.lit(1)))
    )
    # Most texts have no mark at all, which one class of characters tells much faster than a list of them.
    return F.when(text.rlike(r"\p{M}") & text.rlike(f"[{marks}]"), composed).otherwise(text)


def document_key(doc_id: str, text: str) -> Column:
    """64 bits that equal rows of a document table share, and other rows do not."""
    return F.xxhash64(F.col(doc_id).cast("string"), F.col(text))


def rank_rows(df: DataFrame, group: str, order: list[str | Column], rank: str = "rank", size: str = "size") -> DataFrame:
    """``df`` with the place of each row in its group, from 0, as ``rank``, and the rows of the group as ``size``.

    Rows are sorted by range over the cluster and stored; only one number per
    partition and two per group are worked out apart. Equal rows may swap places.
    """
    link, part, at = (free_name(df, name) for name in ("link", "part", "at"))
    stored = cut_lineage(
        df.repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn(link, F.monotonically_increasing_id())
    ).withColumn(part, F.shiftright(link, 33))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
    # One row per partition.
    offsets = F.broadcast(offsets.select(part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    placed = stored.join(offsets, part).withColumn(at, F.col("offset") + F.col(link).bitwiseAND((1 << 33) - 1))
    groups = cut_lineage(
        placed.groupBy(F.col(group).alias("of")).agg(F.min(at).alias("start"), F.count(F.lit(1)).alias("rows"))
    )
    groups = broadcast_if_small(groups)
    found = placed.join(groups, placed[group].eqNullSafe(groups["of"]))
    return found.select(*[placed[c] for c in df.columns], (F.col(at) - F.col("start")).alias(rank), F.col("rows").alias(size))
