"""Repeated passages against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from playmart.llm import passages

WINDOW = 5


def kept_words(rows, window=WINDOW):
    """(words, kept text) per row, comparing every window with every other."""
    first: dict[tuple, int] = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for j in range(len(words) - window + 1 if i is not None else 0):
            key = tuple(words[j : j + window])
            first[key] = min(i, first.get(key, i))
    found = []
    for i, words in split:
        keep = [True] * len(words)
        for j in range(len(words) - window + 1 if i is not None else 0):
            if first[tuple(words[j : j + window])] < i:
                keep[j : j + window] = [False] * window
        found.append((i, len(words), b" ".join(w for w, k in zip(words, keep) if k).decode()))
    return found


def made_up_rows():
    """Texts that share passages, among them odd ones: null, empty, very long, repeated rows, equal ids."""
    draw = random.Random(3)
    word = lambda n: " ".join(draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(n))
    shared = [word(n) for n in (5, 6, 12, 40)]
    rows = [(i, f"{word(8)} {draw.choice(shared)}\n{word(3)}\t{draw.choice(shared)}") for i in range(60, 0, -1)]
    rows += [(100, None), (101, ""), (102, " \n"), (103, "a b c"), (104, shared[3]), (105, word(50_000)), (None, shared[3])]
    return rows + [rows[0], (7, shared[2]), (104, shared[3] + " é ü"), (106, "É é é ü é É é é ü é")]


def test_passages_go_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "BUCKET_BYTES", 1 << 15)
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, "old", 1, "x") for r in rows], "doc_id long, text string, N_Words string, removed int, repeated_id string")
    found = passages.drop_repeated_passages(table.repartition(6), window=WINDOW)
    assert sorted(found.columns) == ["doc_id", "n_removed", "n_words", "removed", "repeated_id", "text"]
    got = sorted(((r["doc_id"], r["n_words"], r["text"]) for r in found.collect()), key=str)
    assert got == sorted(kept_words(rows), key=str)
    for r in found.collect():
        spans = [(s["first"], s["last"]) for s in r["removed"]]
        assert sum(b - a + 1 for a, b in spans) == r["n_removed"]
        assert all(b + 1 < c for (_, b), (c, _) in zip(spans, spans[1:]))


def test_ids_may_be_texts_and_tables_empty(spark):
    passage = "one two three four five six"
    rows = spark.createDataFrame([("b", passage), ("a", passage), ("c", f"x {passage}")], "doc_id string, text string")
    found = passages.drop_repeated_passages(rows, window=WINDOW)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {"a": passage, "b": "", "c": "x"}
    assert passages.drop_repeated_passages(rows.where(F.lit(False))).count() == 0


def test_a_passage_found_everywhere_leaves_each_batch_once():
    import pyarrow as pa

    passage = " ".join("abcdefghijklmnopq")
    batch = pa.RecordBatch.from_pydict({"id": list(range(1000)), "text": [passage.encode()] * 1000})
    rows = [r for out in passages._ask(4, 13)(iter([batch])) for r in out.to_pylist()]
    asked = sum(len(r["hashes"]) // 8 for r in rows if not r["settled"])
    settled = [len(r["hashes"]) // 8 for r in rows if r["settled"]]
    assert asked == 5 and sum(settled) == 999 * 5
    assert max(settled) < 2 * min(settled)


def test_window_hashes_equal_where_words_do():
    words = np.array([3, 1, 4, 1, 5, 3, 1, 4], np.uint64)
    found = passages.window_hashes(words, 3)
    assert found[0] == found[5] and len(set(found.tolist())) == 5
    assert len(passages.window_hashes(words[:2], 3)) == 0
