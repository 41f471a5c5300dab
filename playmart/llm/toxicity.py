"""Score texts for toxicity with two Kneser-Ney word models, one of toxic and one of ordinary texts.

As is usual for Kneser-Ney smoothing, a word counts by the contexts it occurs
in, not by how often it occurs. Its context is the eight words before its first
place in a text, so copies of a text, and a word that one text repeats, count
once. A class's probability of a word is its discounted share of the class's
counts plus a part of the backoff, the counts of both classes together.

A word that does not tell the classes apart is scored by its longest beginning
that does, so inflected forms count by their stem. If there is none, the word is
left to the backoff that both models share, and is no evidence either way.

A text's evidence is the difference of its log-likelihoods under both models
per word. A logistic curve turns it into a score from 0 to 1; the curve is
fitted on labelled texts that the models have not seen.

The same few contexts are enough for a weight however large the corpus, so the
model grows with it. Weights too many for a broadcast stay a table, which is
joined to the words of the texts. Words are lower-case runs of
letters. A text without words has no evidence either way. Null labels are left
out; if a document has several labels, the highest counts. If a class has no
texts, every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from playmart.llm.frames import BROADCAST_ROWS, broadcast_if_small, free_name
from playmart.session import cut_lineage

DISCOUNT = 0.75
CONTEXT_WORDS = 8
#: A word or stem in fewer contexts is left to the backoff.
MIN_CONTEXTS = 5
#: Standard deviations from an even spread, and log-likelihood ratio, that tell the classes apart.
MIN_DEVIATION, MIN_WEIGHT = 4.0, 0.7
#: Characters of the shortest and the longest stem.
STEM = range(4, 13)
#: Words whose weights a worker keeps; beyond that it starts afresh.
KEPT_WORDS = 300_000
WORDS = re.compile(r"[^\W\d_]+")


def fold(doc_id: Column) -> Column:
    """A document's fold, 0 to 4, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def class_counts(texts: DataFrame) -> DataFrame:
    """In how many contexts of each class a word occurs: (word, toxic, ordinary), from (text, label)."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                words = WORDS.findall((text.as_py() or "").lower())
                # The last place written for a word is its first one.
                first = dict(zip(reversed(words), range(len(words) - 1, -1, -1)))
                contexts = [xxhash.xxh3_64_intdigest(" ".join(words[max(0, i - CONTEXT_WORDS) : i])) for i in first.values()]
                columns = [
                    pa.array(first.keys(), pa.string()),
                    pa.array(np.array(contexts, np.uint64).view(np.int64)),
                    pa.array(np.full(len(first), label, np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["word", "context", "label"])

    found = texts.select("text", "label").mapInArrow(seen, "word string, context long, label int").distinct()
    toxic = F.sum("label")
    return found.groupBy("word").agg(toxic.alias("toxic"), (F.count(F.lit(1)) - toxic).alias("ordinary"))


def _units() -> Column:
    """The stems of ``word``, shortest first, and the word itself with a blank at its end."""
    stems = F.transform(F.array(*map(F.lit, STEM)), lambda n: F.when(F.char_length("word") >= n, F.left("word", n)))
    return F.array_append(F.array_compact(stems), F.concat("word", F.lit(" ")))


def word_weights(counts: DataFrame) -> dict[str, float] | DataFrame:
    """Log-likelihood ratio of each word, with a blank at its end, and each stem that tells the classes apart.

    More than BROADCAST_ROWS of them come as a table of (unit, weight).
    """
    counts = cut_lineage(counts)
    classes = ("toxic", "ordinary")
    sums = counts.agg(
        *[F.sum(c).alias(c) for c in classes], *[F.count_if(F.col(c) > 0).alias(f"{c}_words") for c in classes]
    ).first()
    if not sums["toxic"] or not sums["ordinary"]:
        return {}
    total = sums["toxic"] + sums["ordinary"]
    counts = counts.select(F.explode(_units()).alias("unit"), *classes).groupBy("unit").agg(*[F.sum(c).alias(c) for c in classes])

    both = F.col("toxic") + F.col("ordinary")
    even = sums["toxic"] / total
    deviation = F.abs(F.col("toxic") - both * even) / F.sqrt(both * even * (1 - even) + 0.5)

    def chance(c: str) -> Column:
        backoff = DISCOUNT * sums[f"{c}_words"] / sums[c]
        return F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / sums[c] + backoff * both / total

    weight = F.log(chance("toxic") / chance("ordinary"))
    kept = counts.where((both >= MIN_CONTEXTS) & (deviation >= MIN_DEVIATION))
    weights = cut_lineage(kept.select("unit", weight.alias("weight")).where(F.abs("weight") >= MIN_WEIGHT))
    if weights.count() > BROADCAST_ROWS:
        return weights
    rows = weights.toArrow()
    return dict(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()))


def fit_curve(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from evidence to the chance of label 1, by Newton's method."""
    if not len(label) or label.min() == label.max():
        return 1.0, 0.0
    x = np.stack([evidence, np.ones(len(label))], axis=1)
    found = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(slope, x.T @ (label - chance) - 1e-6 * found)
        found += step
        if np.abs(step).max() < 1e-8:
            break
    return float(found[0]), float(found[1])


@dataclass(frozen=True)
class ToxicityModel:
    """The log-likelihood ratios of words and stems, and the curve from evidence to score."""

    weights: dict[str, float] | DataFrame
    curve: tuple[float, float] = (1.0, 0.0)

    def weight(self, word: str) -> float:
        """The weight of the word, or else of its longest stem that has one, or 0."""
        stems = (word[:n] for n in reversed(STEM) if n <= len(word))
        return next((self.weights[u] for u in (f"{word} ", *stems) if u in self.weights), 0.0)


def _joined_evidence(rows: DataFrame, weights: DataFrame, columns: list[str], text: str, name: str) -> DataFrame:
    """As ``_evidence``, with the weights as a table. Equal texts have equal evidence, so it is joined by text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1)):
                words = WORDS.findall(value.as_py().lower())
                counts = Counter(words)
                shares = [n / len(words) for n in counts.values()]
                keys = pa.array([key.as_py()] * len(counts), pa.string())
                yield pa.RecordBatch.from_arrays([keys, pa.array(counts, pa.string()), pa.array(shares, pa.float64())], ["key", "word", "share"])

    key = F.sha2(F.col(text), 256)
    texts = rows.where(F.col(text).isNotNull()).select(key.alias("key"), F.col(text).alias("text")).dropDuplicates(["key"])
    words = texts.mapInArrow(split, "key string, word string, share double")
    known = (
        words.select("word").distinct().select("word", F.posexplode(_units()).alias("rank", "unit"))
        .join(weights, "unit").groupBy("word").agg(F.max_by("weight", "rank").alias("weight"))
    )
    found = words.join(known, "word").groupBy("key").agg(F.sum(F.col("share") * F.col("weight")).alias("evidence"))
    joined = rows.select(*columns, key.alias(free_name(rows, "text_key")))
    return joined.join(found, joined[joined.columns[-1]] == found["key"], "left").select(
        *[joined[c] for c in columns], F.coalesce(found["evidence"], F.lit(0.0)).alias(name)
    )


def _evidence(rows: DataFrame, model: ToxicityModel, columns: list[str], text: str, name: str) -> DataFrame:
    """The ``columns`` of ``rows``, and the evidence of their text as ``name``."""
    if isinstance(model.weights, DataFrame):
        return _joined_evidence(rows, model.weights, columns, text, name)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            found = []
            for value in batch.column(len(columns)):
                words = WORDS.findall((value.as_py() or "").lower())
                if len(known) > KEPT_WORDS:
                    known.clear()
                known.update((w, shared.value.weight(w)) for w in set(words).difference(known))
                found.append(sum(map(known.__getitem__, words)) / max(1, len(words)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.float64())], [*columns, name])

    fields = StructType([*[rows.schema[c] for c in columns], StructField(name, DoubleType())])
    return rows.select(*columns, F.col(text).alias(free_name(rows, "words"))).mapInArrow(score, fields)


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    curve_texts: int = 20_000,
) -> ToxicityModel | None:
    """Models from the labelled documents outside fold 0; none if a class has no texts.

    The word models learn from all labelled texts of folds 2 to 4, the curve
    from about ``curve_texts`` texts of fold 1 at most.
    """
    known = labels.where(F.col(label).isNotNull() & (fold(F.col(doc_id)) != 0))
    known = cut_lineage(
        known.groupBy(F.col(doc_id).alias("labelled")).agg((F.max(label) > 0).cast("int").alias("label"))
    )
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(
        broadcast_if_small(known), F.col("id") == F.col("labelled")
    )
    part = fold(F.col("labelled"))
    weights = word_weights(class_counts(texts.where(part > 1)))
    if isinstance(weights, dict) and not weights:
        return None
    fresh = known.where(part == 1).count()
    share = int((1 << 20) * min(1.0, curve_texts / max(1, fresh)))
    sample = texts.where((part == 1) & (F.pmod(F.xxhash64("labelled"), F.lit(1 << 20)) < share))
    rows = _evidence(sample, ToxicityModel(weights), ["label"], "text", "evidence").toArrow()
    evidence, label_of = (rows.column(c).to_numpy() for c in ("evidence", "label"))
    return ToxicityModel(weights, fit_curve(evidence, label_of))


def score_texts(
    documents: DataFrame, model: ToxicityModel | None, columns: list[str], text: str = "text", score: str = "score"
) -> DataFrame:
    """The ``columns`` of ``documents``, and each text's toxicity from 0 to 1 as ``score``."""
    if model is None:
        return documents.select(*columns, F.lit(0.0).alias(score))
    slope, offset = model.curve
    chance = 1 / (1 + F.exp(-(slope * F.col(score) + offset)))
    return _evidence(documents, model, columns, text, score).select(*columns, chance.alias(score))
