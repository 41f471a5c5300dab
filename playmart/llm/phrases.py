"""Find word sequences that occur far more often than their parts would by chance.

Texts are written once as chunks of word numbers. Words are then ranked by
frequency, and so the pairs of neighbours in a chunk fall into tiles of two
ranges of ranks. A crowded tile is counted by direct address in a dense array,
the others together as sorted codes. Spark adds the chunks' counts up. Frequent
pairs are ranked in their turn and replace what they were made of, so that the
next pairs are phrases one word longer: of "a b c", the pairs "a b" and "b c"
are neighbours.

Everything is counted per language; a null language is ``und``. A to Z count as
lower case. Words end at blanks and tabs, and no phrase crosses ``.,;:!?``, a
line end or a text end. Null and empty texts have no words. Only phrases in at
least ``min_count`` places are ever given a number, and so are all their parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from playmart.llm.frames import broadcast_if_small, rank_rows
from playmart.session import cut_lineage, scratch_dir

#: Stands for the end of a piece of text; no UTF-8 text holds this byte.
BREAK = b"\xff"
BREAKS = b".,;:!?\n\x0b\x0c\r"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PIECES = bytes.maketrans(UPPER + BREAKS, UPPER.lower() + BREAK * len(BREAKS))
#: Words that a task gathers before it writes its longest chunk, about; a longer text is in one chunk.
CHUNK_WORDS = 250_000
#: Chunks are long rows, so that Parquet must look at its buffers after each one and not after every hundredth.
LONG_ROWS = {
    "parquet.block.size": str(16 << 20), "parquet.block.size.row.check.min": "1", "parquet.block.size.row.check.max": "1",
    "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1",
}
#: Ranks along one side of a tile.
TILE = 256


class _Numbers(dict):
    """Words numbered in the order they are met, from 1; a break is 0."""

    def __init__(self) -> None:
        self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _chunks(chunk_words: int):
    """Texts of one language as word numbers, with the words and how often each occurs."""

    def chunk(lang: str, numbers: _Numbers, texts: list[np.ndarray]) -> pa.RecordBatch:
        codes = np.concatenate(texts)
        counts = np.bincount(codes, minlength=len(numbers))[1:]
        words = [w.decode() for w in list(numbers)[1:]]
        columns = [[lang], [words], [counts.tolist()], [codes.tobytes()]]
        kinds = [pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "words", "counts", "codes"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_chunks: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
        sizes: Counter = Counter()
        gathered = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or b"").translate(PIECES).replace(BREAK, b" " + BREAK + b" ").split()
                words.append(BREAK)
                numbers, texts = open_chunks.setdefault(lang, (_Numbers(), []))
                texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                sizes[lang] += len(words)
                gathered += len(words)
                if gathered >= chunk_words:
                    longest = max(sizes, key=sizes.get)
                    gathered -= sizes.pop(longest)
                    yield chunk(longest, *open_chunks.pop(longest))
        for lang, parts in open_chunks.items():
            yield chunk(lang, *parts)

    return write


def tile_counts(left: np.ndarray, right: np.ndarray, side: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, as left rank times 2**32 plus right rank, and how often each occurs."""
    tile = (left // side).astype(np.int64) << 32 | right // side
    order = np.argsort(tile, kind="stable")
    starts = np.flatnonzero(np.diff(tile[order], prepend=-1))
    sizes = np.diff(np.append(starts, len(order)))
    pairs, counts, sparse = [], [], [order[:0]]
    for start, size in zip(starts, sizes):
        rows = order[start : start + size]
        if size < side * side // 8:
            sparse.append(rows)
            continue
        dense = np.bincount(left[rows] % side * side + right[rows] % side)
        cells = np.flatnonzero(dense)
        base = (left[rows[0]] // side * side, right[rows[0]] // side * side)
        pairs.append((cells // side + base[0]) << 32 | (cells % side + base[1]))
        counts.append(dense[cells])
    rows = np.concatenate(sparse)
    codes, found = np.unique(left[rows] << 32 | right[rows], return_counts=True)
    return np.concatenate([*pairs, codes]), np.concatenate([*counts, found])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of neighbours occurs in each chunk."""
    for batch in batches:
        for chunk, lang, codes in zip(*batch.columns):
            ranks = np.frombuffer(codes.as_buffer(), np.int32)
            both = np.flatnonzero((ranks[:-1] > 0) & (ranks[1:] > 0))
            pairs, counts = tile_counts(ranks[both].astype(np.int64), ranks[both + 1].astype(np.int64))
            n = len(pairs)
            columns = [pa.repeat(chunk, n), pa.repeat(lang, n), pa.array(pairs), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "lang", "item", "n"])


def _replace_words(numbers: np.ndarray, items: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The ranks of words in place of their numbers, 0 for rare ones."""
    table = np.zeros(numbers.max(initial=0) + 1, np.int32)
    table[items] = ranks
    return table[numbers]


def _replace_pairs(old: np.ndarray, items: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The ranks of frequent pairs where their first part was, 0 elsewhere."""
    new = np.zeros(len(old), np.int32)
    both = np.flatnonzero((old[:-1] > 0) & (old[1:] > 0)) if len(items) else []
    if len(both):
        pairs = old[both].astype(np.int64) << 32 | old[both + 1]
        order = np.argsort(items)
        at = order[np.minimum(np.searchsorted(items, pairs, sorter=order), len(items) - 1)]
        new[both] = np.where(items[at] == pairs, ranks[at], 0)
    return new


def _frequent(counts: DataFrame, min_count: int) -> DataFrame:
    """The items of a language in at least ``min_count`` places, ranked from 1 by frequency."""
    sums = counts.groupBy("lang", "item").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    ranked = rank_rows(sums, "lang", [F.col("n").desc(), "item"])
    return cut_lineage(ranked.select("lang", "item", "n", (F.col("rank") + 1).cast("int").alias("rank")))


def _store(chunks: DataFrame, folder: str) -> DataFrame:
    chunks.write.options(**LONG_ROWS).parquet(folder)
    return chunks.sparkSession.read.parquet(folder)


def _replace(chunks: DataFrame, places: DataFrame, frequent: DataFrame, replace, folder: str) -> DataFrame:
    """``chunks`` with ranks for their items; ``places`` has (chunk, lang, item) and the ``key`` that stands for it."""

    def rank(chunk: pa.Table, known: pa.Table) -> pa.Table:
        codes = np.frombuffer(chunk["codes"][0].as_buffer(), np.int32)
        new = replace(codes, known["key"].to_numpy(), known["rank"].to_numpy())
        return chunk.set_column(2, "codes", pa.array([new.tobytes()], pa.binary()))

    known = places.join(broadcast_if_small(frequent.select("lang", "item", "rank")), ["lang", "item"]).select(F.col("chunk").alias("of"), "key", "rank")
    # Spark sorts the items by chunk and may spill them, so a task holds those of one chunk at a time.
    both = chunks.groupBy("chunk").cogroup(known.groupBy("of"))
    return _store(both.applyInArrow(rank, "chunk long, lang string, codes binary"), folder)


def count_phrases(
    documents: DataFrame, lang: str = "lang", text: str = "text", min_count: int = 100, longest: int = 5,
    chunk_words: int = CHUNK_WORDS,
) -> tuple[list[DataFrame], DataFrame]:
    """Frequent phrases of 1 to ``longest`` words, a table for each length, and all words per language.

    A phrase has (lang, rank, phrase, last, n, heads, tails), and ``left`` and
    ``right``, the ranks of what it is without its last and its first word.
    ``heads`` and ``tails`` count its first and its last 1, 2, ... words.
    """
    folder = scratch_dir(documents.sparkSession, "phrases")
    rows = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")), F.col(text).cast("binary"))
    written = rows.mapInArrow(_chunks(chunk_words), "lang string, words array<string>, counts array<long>, codes binary")
    stored = _store(written.withColumn("chunk", F.monotonically_increasing_id()), f"{folder}/words")
    words = stored.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "word"))
    words = words.select("chunk", "lang", (F.col("at") + 1).cast("long").alias("key"), F.col("word.words").alias("item"), F.col("word.counts").alias("n"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))

    frequent = _frequent(words, min_count)
    none = F.array().cast("array<long>")
    phrases = frequent.select(
        "lang", "rank", F.col("item").alias("phrase"), F.col("item").alias("last"), "n", none.alias("heads"), none.alias("tails"),
        F.lit(None).cast("int").alias("left"), F.lit(None).cast("int").alias("right"),
    )
    found = [phrases]
    chunks, places, replace = stored.select("chunk", "lang", "codes"), words, _replace_words
    for length in range(2, longest + 1):
        chunks = _replace(chunks, places, frequent, replace, f"{folder}/{length}")
        places = chunks.mapInArrow(_count_pairs, "chunk long, lang string, item long, n long")
        frequent = _frequent(places, min_count)
        found.append(cut_lineage(_spell(frequent, found[-1])))
        places, replace = places.withColumn("key", F.col("item")), _replace_pairs
    return found, totals


def _spell(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs of phrases as phrases one word longer, with the counts of their parts."""
    left = parts.select("lang", F.col("rank").alias("left"), "phrase", F.col("n").alias("left_n"), F.col("heads").alias("left_heads"))
    right = parts.select("lang", F.col("rank").alias("right"), "last", F.col("n").alias("right_n"), F.col("tails").alias("right_tails"))
    pairs = pairs.withColumn("left", F.shiftright("item", 32).cast("int")).withColumn("right", F.col("item").bitwiseAND((1 << 32) - 1).cast("int"))
    return pairs.join(left, ["lang", "left"]).join(right, ["lang", "right"]).select(
        "lang", "rank", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n",
        F.array_append("left_heads", F.col("left_n")).alias("heads"),
        F.array_append("right_tails", F.col("right_n")).alias("tails"),
        "left", "right",
    )


def _weakest_cut(length: int) -> Column:
    """Score of the cut whose parts explain the phrase best, and the counts of these parts."""
    def exact(c: Column) -> Column:
        return c.cast("decimal(19,0)")

    cuts = []
    for k in range(1, length):
        l, r = F.col("heads")[k - 1], F.col("tails")[length - k - 1]
        score = F.call_function("div", exact(F.col("n")) * 1000 * exact(F.col("words")), exact(l) * exact(r))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(
    documents: DataFrame, lang: str = "lang", text: str = "text", min_count: int = 100, longest: int = 5, top: int = 2000,
    chunk_words: int = CHUNK_WORDS,
) -> DataFrame:
    """The ``top`` phrases of two words and more of each language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``n`` all words, and ``l`` and ``r`` the two parts
    at the cut with the lowest score, 1000 * a * n / (l * r) rounded down. A
    phrase is left out where a longer one occurs as often. Ties go to the more
    frequent phrase, then to the first in order of UTF-8 bytes.
    """
    phrases, totals = count_phrases(documents, lang, text, min_count, longest, chunk_words)
    totals = cut_lineage(totals)
    scored = None
    for i, found in enumerate(phrases[1:], 1):
        if i + 1 < len(phrases):
            longer = phrases[i + 1].select("lang", F.explode(F.array("left", "right")).alias("rank"), F.col("n").alias("longer"))
            longer = longer.groupBy("lang", "rank").agg(F.max("longer").alias("longer"))
            found = found.join(longer, ["lang", "rank"], "left").where("longer IS NULL OR longer < n")
        cut = found.join(totals, "lang").select("lang", "phrase", "n", "words", _weakest_cut(i + 1).alias("cut"))
        scored = cut if scored is None else scored.unionByName(cut)
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (
        scored.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
