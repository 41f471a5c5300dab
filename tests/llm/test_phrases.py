"""Collocations against counting every word sequence."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmart.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_count, top, longest=5):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    result = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = {
            p[i : i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if a >= count[p[i : i + n]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return result


def made_up_rows():
    """Texts with set phrases, and odd ones: null, empty, only marks, very long, repeated; a null language."""
    draw = random.Random(5)
    sets = ["New York City", "as far as I know", "ça va", "a a a a"]
    rows = []
    for i in range(300):
        words = [draw.choice([*sets, *"abcdefghij", "É", "x.y", "end\n", "stop,"]) for _ in range(draw.randint(1, 40))]
        rows.append(([None, "de", "en"][i % 3], draw.choice([" ", "\t ", " "]).join(words)))
    return rows + [("de", None), ("fr", ""), ("fr", " .,;\n"), ("en", "a b " * 40_000), rows[0], rows[0]]


@pytest.mark.parametrize("chunk_words", [1_000_000, 500])
def test_collocations_equal_plain_counting(spark, chunk_words):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, rank int, chunk int").repartition(4)
    found = phrases.collocations(table, min_count=12, top=60, chunk_words=chunk_words)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected(rows, 12, 60))


def test_nothing_frequent_gives_nothing(spark):
    table = spark.createDataFrame([("en", "a b"), (None, None)], "lang string, text string")
    assert phrases.collocations(table).count() == 0
    assert phrases.collocations(table.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("side", [2, 256])
def test_tiles_count_like_a_plain_counter(side):
    draw = np.random.default_rng(1)
    left = np.minimum(draw.zipf(1.3, 200_000), 5000).astype(np.int64)
    right = np.minimum(draw.zipf(1.3, 200_000), 5000).astype(np.int64)
    pairs, counts = phrases.tile_counts(left, right, side)
    assert len(set(pairs.tolist())) == len(pairs)
    assert dict(zip(zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist()), counts.tolist())) == Counter(zip(left.tolist(), right.tolist()))


def test_scores_are_exact_beyond_64_bits(spark):
    a, words, l, r = 3_000_000_000_001, 40_000_000_000_000_003, 3_000_000_000_007, 3_100_000_000_003
    row = spark.createDataFrame([(a, words, [l], [r])], "n long, words long, heads array<long>, tails array<long>")
    assert row.select(phrases._weakest_cut(2)["score"]).first()[0] == 1000 * a * words // (l * r)


def test_words_held_do_not_grow_with_the_number_of_languages():
    read = []

    def batches():
        for i in range(50):
            read.append(i)
            yield pa.record_batch([[f"lang {i}"], [b"a b c d e f g h i"]], ["lang", "text"])

    written = phrases._chunks(100)(batches())
    next(written)
    assert len(read) == 10
    assert 1 + sum(1 for _ in written) == 50
