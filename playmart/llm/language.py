"""Tell the language of texts: by known words first, then by ever shorter character n-grams.

A known word adds its log frequency in each language. A word that no language
knows is cut into n-grams of four characters, its ends marked; if none of them
is known, into three, two and then single characters. A text's language has the
highest sum, and the score is that language's share when the mean per word is
turned into probabilities.

Words are lower-case runs of letters. A text without letters, or a null, is
``und`` with score 0; so is every text if there is nothing to learn from. Ties
go to the language first in order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from playmart.session import cut_lineage

LONGEST = 4
WORDS = re.compile(r"[^\W\d_]+")
#: Words whose scores a worker keeps; beyond that it starts afresh.
KEPT_WORDS = 300_000


def grams(word: str, n: int) -> list[str]:
    """The word's runs of ``n`` characters, with a blank at both ends."""
    marked = f" {word} " if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def language_counts(texts: DataFrame) -> DataFrame:
    """How often each word and n-gram occurs per language: (lang, size, gram, n); size 0 marks words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words.setdefault(lang, Counter()).update(WORDS.findall((text.as_py() or "").lower()))
            found: Counter = Counter()
            for lang, counted in words.items():
                for word, n in counted.items():
                    found[lang, 0, word] = n
                    for size in range(1, LONGEST + 1):
                        for gram in grams(word, size):
                            found[lang, size, gram] += n
            keys = list(zip(*found)) or [[], [], []]
            columns = [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int32()), pa.array(keys[2], pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(list(found.values()), pa.int64())], ["lang", "size", "gram", "n"])

    counted = texts.select("lang", "text").mapInArrow(count, "lang string, size int, gram string, n long")
    return counted.groupBy("lang", "size", "gram").agg(F.sum("n").alias("n"))


class _Rows(dict):
    """Words met so far, each with the row of ``table`` that has its log frequencies."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.table = model, np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self.model.word(word)
        return row


class LanguageModel:
    """Log frequencies of words and n-grams per language."""

    def __init__(self, rows: list[tuple[str, int, str, int]], totals: dict[tuple[str, int], int]) -> None:
        self.languages = sorted({lang for lang, _ in totals})
        place = {lang: i for i, lang in enumerate(self.languages)}
        #: What an unseen entry gets: half of one occurrence.
        floor = np.log(
            [[0.5 / max(1, totals.get((lang, size), 0)) for lang in self.languages] for size in range(LONGEST + 1)]
        )
        self.known: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST + 1)]
        for lang, size, gram, n in rows:
            entry = self.known[size].setdefault(gram, floor[size].copy())
            entry[place[lang]] = np.log(n / totals[lang, size])
        self.floor = floor[1]
        self.seen = _Rows(self)

    def word(self, word: str) -> np.ndarray:
        """Log frequency of a word in each language."""
        if word in self.known[0]:
            return self.known[0][word]
        for size in range(LONGEST, 0, -1):
            parts = [self.known[size][g] for g in grams(word, size) if g in self.known[size]]
            if parts:
                return sum(parts) / len(parts)
        return self.floor

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and its score."""
        words = WORDS.findall((text or "").lower())
        if not self.languages or not any(c.isalpha() for word in words for c in word):
            return "und", 0.0
        if len(self.seen) > KEPT_WORDS:
            self.seen.clear()
        rows = np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))
        mean = self.seen.table[rows].mean(axis=0)
        chance = np.exp(mean - mean.max())
        best = int(chance.argmax())
        return self.languages[best], float(chance[best] / chance.sum())


def learn_languages(texts: DataFrame, sample_texts: int = 500) -> LanguageModel:
    """A model from (key, lang, text), fitted on about ``sample_texts`` texts of each language at most.

    The sample follows a hash of ``key`` and bounds the model, which keeps every
    word and n-gram of these texts.
    """
    sizes = {r["lang"]: r["n"] for r in texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen: Column = F.lit(False)
    for lang, n in sizes.items():
        share = int((1 << 30) * min(1.0, sample_texts / n))
        chosen = chosen | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share))
    counts = cut_lineage(language_counts(texts.where(chosen)))
    sums = counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    totals = {(r["lang"], r["size"]): r["total"] for r in sums.collect()}
    rows = counts.select("lang", "size", "gram", "n").toArrow().to_pydict()
    return LanguageModel(list(zip(*rows.values())), totals)


def identify_languages(
    documents: DataFrame, model: LanguageModel, keys: list[str], text: str = "text"
) -> DataFrame:
    """One row per document: the ``keys`` columns, lang_pred and score."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(len(keys))]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*keys, "lang_pred", "score"])

    fields = ", ".join(f"`{k}` {documents.schema[k].dataType.simpleString()}" for k in keys)
    return documents.select(*keys, text).mapInArrow(predict, f"{fields}, lang_pred string, score double")
