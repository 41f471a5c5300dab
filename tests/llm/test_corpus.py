"""Corpus operators against brute force, on small rows that also hold odd ones."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from playmart.llm import (
    decontaminate, language, licenses, line_dedup, mixing, neighbours, sharding, simhash, token_counts, toxicity,
)
from playmart.llm.frames import compose

FIELDS = "doc_id long, text string, lang string, source string, size string, n string"


def sentence(seed: int, n: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdegilmnorstu") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for these tests: repeats, nulls, empty, blank and long ones, and equal ids."""
    texts = [sentence(i % 25) + ("" if i < 25 else " end") for i in range(50)]
    texts += [None, "", " \n\t", "one", "É\nUP up\r\n\nup up \n", sentence(99, 30_000), texts[0], texts[0]]
    found = [(i, t, "xy"[i % 2], [None, "b", "a"][i % 3], "old", "x") for i, t in enumerate(texts)]
    return found + [found[0], (None, "no id here at all", None, None, None, None), (3, "other text of an id", "x", "b", "", "")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, FIELDS).repartition(5).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], FIELDS)


def test_licences_are_found_and_others_are_not(spark, documents, nothing):
    templates = licenses.template_table(spark)
    notices = [(i, f"{sentence(i)}. {text} {sentence(i + 1)}") for i, (_, text) in enumerate(licenses.TEMPLATES)]
    notices += [(100, licenses.TEMPLATES[2][1].upper()), (101, "Released under the MIT"), (102, None)]
    found = licenses.scan_licenses(spark.createDataFrame(notices, "doc_id long, text string"), templates).collect()
    wanted = {(i, name) for i, (name, _) in enumerate(licenses.TEMPLATES)} | {(100, "MIT")}
    assert {(r["doc_id"], r["license"]) for r in found} == wanted
    assert licenses.scan_licenses(documents, templates).count() == 0
    assert licenses.scan_licenses(nothing, templates).count() == 0


def test_changed_notices_are_found_as_by_comparing_all_shingles(spark):
    # Notices with words made up, left out or changed for this test.
    draw = random.Random(5)
    rows, shingles = [], lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    names = [(f"L{i}", sentence(1000 + i, 5 + 3 * i)) for i in range(14)]
    for _ in range(300):
        words = draw.choice(names)[1].split()
        for _ in range(draw.randint(0, 2)):
            at = draw.randrange(len(words))
            words[at : at + draw.randint(0, 1)] = draw.choice([[], ["new"]])
        rows.append((len(rows), f"{sentence(2000 + len(rows), 9)} {' '.join(words)} {sentence(3000 + len(rows), 9)}"))
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.template_table(spark, names))
    wanted = {}
    for doc_id, text in rows:
        for name, template in names:
            asked = shingles(template.split())
            share = len(asked & shingles(text.split())) / len(asked)
            if share >= 0.8:
                wanted[doc_id, name] = (round(share, 9), f" {template} " in text)
    assert {(r["doc_id"], r["license"]): (round(r["containment"], 9), r["verbatim"]) for r in found.collect()} == wanted
    with pytest.raises(ValueError):
        licenses.scan_licenses(found.withColumn("text", F.lit("")), licenses.template_table(spark, licenses.NOTICES))


def test_only_parts_with_words_of_a_template_are_searched(spark):
    notice = licenses.TEMPLATES[2][1]
    template = spark.range(1).select(licenses.word_hashes(F.lit(notice)).alias("words"))
    wanted = set(template.select(licenses.shingle_hashes(F.col("words"), 5)).first()[0])
    # 600 words before the notice take up two parts and some of the third.
    rows = [(1, f"{sentence(1, 600)} {notice}"), (2, sentence(2, 600)), (3, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", licenses.word_hashes(F.col("text")).alias("words"))
    searched = licenses._with_shingles(licenses._parts(texts, 20), 5, wanted)
    assert {(r["doc_id"], r["base"] + r["own"]) for r in searched.collect()} == {(1, 512)}


def test_sibling_licences_are_told_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    notices = {
        "GPL-2.0": f"This program is free software; {gnu.format('General Public License')}; either version 2 of the License, or later",
        "LGPL-3.0": f"This library is free software: {gnu.format('Lesser General Public License')}, either version 3 of the License",
        "AGPL-3.0": f"This program is free software: {gnu.format('Affero General Public License')}, either version 3 of the License",
        "GPL-3.0": f"This program is free software: {gnu.format('General Public License')}, either version 3 of the License",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    }
    short = "This work is licensed under the GNU General Public License, version"
    rows = [*notices.items(), ("GPL-2.0 GPL-3.0", f"{short} 2. {sentence(1)} {short} 3.")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string"), licenses.template_table(spark))
    assert {(r["doc_id"], r["license"]) for r in found.collect()} == {(names, n) for names, _ in rows for n in names.split()}


def test_token_counts_of_all_prefixes(spark, documents, rows, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)

    def count(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    counted = token_counts.count_tokens(documents, file).collect()
    wanted = Counter((r[0], len((r[1] or "").encode()), count(r[1] or "")) for r in rows)
    assert Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in counted) == wanted
    assert token_counts.count_tokens(nothing, file).count() == 0
    odd = ["he'll  say 'rest\n\n we're <|endoftext|>?<|endo  漢字 \x85\x1c é", "x" * 300, "  ", "'re 've"]
    tables = token_counts.prefix_tables(spark.createDataFrame(enumerate(odd), "doc_id long, text string"), file)
    for doc_id, counts in tables.collect():
        assert counts == [count(odd[doc_id][:i]) for i in range(len(odd[doc_id]) + 1)]


def test_nearest_vectors_have_exact_scores_and_high_recall(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, draw.standard_normal(16).tolist()) for i in range(600)]
    vectors += [(i, vectors[7][1]) for i in range(600, 640)]  # ties
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [math.nan] * 16), (1003, [None] * 16), (1004, []), (None, vectors[0][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, block_size=200).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    exact = np.array([v for _, v in vectors], np.float32).astype(float)
    assert sorted(found) == list(range(0, 640, 20))
    hits = 0
    for q, near in found.items():
        products = (exact * exact[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(640), -products)) if i != q][:20]
        assert [r for r, _, _ in sorted(near)] == list(range(1, 21))
        assert all(products[v] == pytest.approx(s, abs=1e-12) for _, v, s in near)
        hits += len(set(best) & {v for _, v, _ in near})
    assert hits >= 0.9 * 20 * len(found)
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_near_duplicate_groups_equal_brute_force(documents, rows, nothing, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 3)
    monkeypatch.setattr(simhash, "CELL_SIDE", 4)

    def print_of(text):
        words = (text or "").encode().lower().split()
        spans = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in spans]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {(r[0], r[1]): print_of(r[1]) for r in rows}
    near = {p: p for p in prints.values()}
    for _ in near:
        near = {p: min(near[q] for q in near if (p ^ q).bit_count() <= 4) for p in near}
    least = {}
    for (doc_id, _), p in prints.items():
        if doc_id is not None:
            least[near[p]] = min(doc_id, least.get(near[p], doc_id))
    got = Counter((r[0], r[1] & (1 << 64) - 1, r[2]) for r in simhash.near_duplicate_groups(documents).collect())
    assert got == Counter((r[0], prints[r[0], r[1]], least.get(near[prints[r[0], r[1]]])) for r in rows)
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_toxicity_and_language_are_learned(spark, documents, nothing):
    words = {"x": "uno dos tres casa perro", "y": "one two three house doggy"}
    made = [
        (i, f"{sentence(i, 20)} {words[lang]} {'vile scum' if i % 3 == 0 else ''}", lang, int(i % 3 == 0))
        for i in range(400) for lang in ["xy"[i % 2]]
    ]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, toxic int")
    model = toxicity.learn_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    scored = toxicity.score_texts(table, model, ["doc_id", "toxic"]).where(toxicity.fold(F.col("doc_id")) == 0).collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored)
    assert toxicity.score_texts(documents, model, documents.columns).count() == documents.count()
    assert toxicity.learn_toxicity(nothing, table.select("doc_id", "toxic")) is None
    assert toxicity.score_texts(table, None, ["doc_id"]).where("score != 0").count() == 0

    speech = language.learn_languages(table.where("doc_id < 300").select(F.col("doc_id").alias("key"), "lang", "text"))
    told = language.identify_languages(table.where("doc_id >= 300"), speech, ["doc_id", "lang"]).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in told]) > 0.9
    assert speech.predict(None) == speech.predict(" 12 !") == speech.predict("² ½ 12") == ("und", 0.0)
    empty = language.learn_languages(nothing.select(F.col("doc_id").alias("key"), "lang", "text"))
    assert empty.predict("word") == ("und", 0.0)


def test_toxic_stems_count_in_new_forms_and_copies_count_once(spark):
    # Words made up for this test; every toxic text inflects the stem in its own way.
    made = [(i, f"{sentence(i, 20)} {f'vrokk{sentence(-i, 1)}' if i % 3 == 0 else ''}", int(i % 3 == 0)) for i in range(400)]
    # One text labelled toxic by mistake, copied many times.
    made += [(i, "quiet zebras wander home", 1) for i in range(400, 440)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert model.weight("vrokkandere") > 1
    assert model.weight("zebras") == model.weight("vro") == 0
    fresh = [(i % 2, f"{sentence(1000 + i, 20)} {'vrokkander' if i % 2 else ''}") for i in range(50)]
    scored = toxicity.score_texts(spark.createDataFrame(fresh, "toxic int, text string"), model, ["toxic"]).collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored)


def test_rare_toxic_words_count_in_large_tables_and_weights_may_be_a_table(spark, documents, monkeypatch):
    # Counts and words made up for this test: 900 contexts among a billion.
    counts = spark.createDataFrame([("vrokk", 900, 0), ("some", 10**8, 9 * 10**8)], "word string, toxic long, ordinary long")
    assert toxicity.word_weights(counts)["vrokk "] > 1

    made = [(i, f"{sentence(i, 20)} {'Vrokkan vrokk' if i % 3 == 0 else ''}", int(i % 3 == 0)) for i in range(400)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")

    def scores():
        model = toxicity.learn_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
        scored = [toxicity.score_texts(rows, model, ["doc_id"]).collect() for rows in (table, documents)]
        return [sorted((r["doc_id"] or 0, round(r["score"], 6)) for r in rows) for rows in scored]

    small = scores()
    monkeypatch.setattr(toxicity, "BROADCAST_ROWS", 0)
    assert scores() == small


def test_shards_have_gapless_slots_and_few_records_move(spark, documents, nothing):
    placed = sharding.assign_shards(documents.withColumn("SHARD", F.lit("old")), "doc_id", [1.0, 2.0, 1.0]).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(placed) == documents.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    few, more = (sharding.rendezvous_shard(F.col("id"), [1.0, 3.0, *new]) for new in ([], [1.0]))
    moved = spark.range(5000).select(few.alias("few"), more.alias("more")).collect()
    assert all(r["more"] in (r["few"], 2) for r in moved)
    assert np.mean([r["few"] == 1 for r in moved]) == pytest.approx(0.75, abs=0.03)
    assert np.mean([r["more"] == 2 for r in moved]) == pytest.approx(0.2, abs=0.03)
    assert sharding.assign_shards(nothing, "doc_id", [1.0]).count() == 0


def test_benchmark_questions_are_found_with_other_values(spark, documents, nothing):
    # Questions and texts made up for this test.
    asked = "Yesterday the farmer Anna sold 12 brown eggs for 3 dollars, and then Anna bought 12 small candles."
    table = spark.createDataFrame([(1, asked), (1, asked), (2, None), (3, "too short")], "item_id long, text string")
    again = asked.replace("Anna", "Bruno").replace("12", "30").replace("dollars", "euros")
    texts = [asked, f"{sentence(1)}. {again} {sentence(2)}", again.replace("30 small", "31 small"), asked[:40], None]
    found = decontaminate.find_benchmark(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), table)
    assert {(r["doc_id"], r["item_id"], r["reworded"]) for r in found.collect()} == {(0, 1, False), (1, 1, True)}
    assert decontaminate.find_benchmark(documents, table).count() == 0
    assert decontaminate.find_benchmark(nothing, table).count() == 0


def test_benchmark_questions_are_found_when_some_values_disagree(spark):
    # Questions and texts made up for this test.
    asked = f"{sentence(1, 30)} sold 12 eggs {sentence(2, 30)} for 12 coins {sentence(3, 30)} with 7 spoons {sentence(4, 30)}"
    changes = [("12 coins", "13 coins"), ("7", "12"), ("12 eggs", "3 eggs"), ("sold", "lent")]
    texts = [asked.replace(*change) for change in changes]
    texts += [asked.replace("12 eggs", "3 eggs").replace("12 coins", "4 coins"), sentence(2, 30)]
    rows = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    found = decontaminate.find_benchmark(rows, spark.createDataFrame([(1, asked)], "item_id long, text string"))
    assert {(r["doc_id"], r["reworded"]) for r in found.collect()} == {(0, True), (1, True), (2, True), (3, False), (4, True)}


def test_benchmark_questions_are_found_in_any_case_and_line_breaks(spark):
    # Questions and texts made up for this test; the second question is hardly anything but slots.
    asked = f"{sentence(1, 8)} to Berlin {sentence(2, 7)} with Clara {sentence(3, 8)} for 12 coins"
    names = "so Anna and Bruno and Clara met 3 Poles, 4 Danes and 12 Finns"
    texts = [asked.lower(), asked.upper(), asked.replace(" ", "\n"), asked.replace(" ", "  "), asked.lower().replace("12", "15")]
    texts += [asked.replace("Berlin", "Paris").replace(" ", "\n "), names.upper(), sentence(2, 7), names.replace("and", "or")]
    rows = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    found = decontaminate.find_benchmark(rows, spark.createDataFrame([(1, asked), (2, names)], "item_id long, text string"))
    wanted = {(i, 1, i > 3) for i in range(6)} | {(6, 2, False)}
    assert {(r["doc_id"], r["item_id"], r["reworded"]) for r in found.collect()} == wanted


def covered_shares(texts, questions):
    """By brute force: the share of each question's words that a text has in runs of five."""

    def words(text):
        return re.findall(r"[^\W_]+", unicodedata.normalize("NFC", text or "").lower())

    for doc_id, text in enumerate(map(words, texts)):
        for item_id, asked in enumerate(map(words, questions)):
            n = min(5, len(asked))
            runs = {tuple(text[i : i + n]) for i in range(len(text) - n + 1)}
            at = {i + k for i in range(len(asked) - n + 1) if tuple(asked[i : i + n]) in runs for k in range(n)}
            if asked and 2 * len(at) >= len(asked):
                yield doc_id, item_id, len(at) / len(asked)


def test_texts_without_marks_are_passed_over_quickly(spark):
    # Looking for each mark of the list takes several times as long as looking for any mark.
    condition = str(compose(F.col("text")))
    assert 0 < condition.find("p{M}") < condition.find("\u0300")


def test_letters_and_marks_are_composed(spark):
    written = ["e\u0301", "a\u0323\u0302", "a\u0302\u0323", "\u00e2\u0323", "か\u3099", "plain é", "x\u0301", None]
    rows = spark.createDataFrame([(w,) for w in written], "text string").select(compose(F.col("text")))
    assert [r[0] for r in rows.collect()] == [w and unicodedata.normalize("NFC", w) for w in written]


def test_mix_meets_its_targets(documents, nothing):
    taken = mixing.taken_words(documents, block_words=16, shards=5).collect()
    assert len(taken) == documents.count()
    by_source = {}
    for r in taken:
        assert r["taken"] <= 3 * r["size"]
        words, _ = by_source.get((r["source_size"], r["target"]), (0, 0))
        by_source[r["source_size"], r["target"]] = words + r["taken"], 0
    assert sum(t for _, t in by_source) == pytest.approx(sum(s for s, _ in by_source))
    assert all(abs(words - target) <= 1 for (_, target), (words, _) in by_source.items())
    again = mixing.taken_words(documents, block_words=16, shards=5).collect()
    assert Counter(taken) == Counter(again)
    assert mixing.taken_words(nothing).count() == mixing.mixed_blocks(nothing).count() == 0
    index = np.arange(1000)
    assert sorted(mixing.permuted(index, np.full(1000, 1000), np.full(1000, 5))) == index.tolist()


def test_blocks_are_whole_and_shards_hold_what_was_drawn(spark, documents):
    stored, used, link = mixing.mix_sources(documents, block_words=16, shards=5)
    blocks = mixing.mixed_blocks(documents, block_words=16, shards=5)
    assert blocks.columns == [*documents.columns, *mixing.BLOCK]
    texts = {r[link]: (r["text"] or "").encode().split() for r in stored.collect()}
    wanted, shards = {}, {}
    for p in sorted(used.collect(), key=lambda r: r["at"]):
        block = (p["source_number"], p["slot"])
        wanted.setdefault(block, []).extend(texts[p[link]][p["first_word"] : p["first_word"] + p["n_words"]])
        shards[block] = p["shard"]
    found = blocks.collect()
    assert {(r["source_number"], r["slot"]): r["text"].encode().split() for r in found} == wanted and len(found) == len(wanted)
    slots = Counter(number for number, _ in wanted)
    assert sum(len(words) < 16 for words in wanted.values()) <= 4 * len(slots)
    drawn = mixing.draw_counts([slots[i] for i in range(len(slots))], 5, 7)
    assert Counter((s, n) for (n, _), s in shards.items()) == Counter({(i, k): n for (i, k), n in np.ndenumerate(drawn) if n})


def test_lines_settle_between_batches_of_a_table_under_any_path(spark, tmp_path):
    # Texts made up for this test; every one has the first line.
    texts = [f"in all\n{'in half' if i % 2 else i}\n{i // 5}" for i in range(100)]
    folder = str(tmp_path / "with space %41 ü" / "k=a:b")
    spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(3).write.parquet(folder)
    table = spark.read.parquet(folder)
    index = line_dedup.index_in_batches(table)
    assert len(index.settled) == 2
    first = {r["hash"] for r in index._read(index.settled[:1]).collect()}
    # The later batches came without what had settled, so it does not settle again.
    assert first and not first & {r["hash"] for r in index._read(index.settled[1:]).collect()}
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table, index).collect()}
    assert found == {i: f"{i // 5}" if i % 2 else f"{i}\n{i // 5}" for i in range(100)}


def test_repeated_lines_go(spark, tmp_path):
    draw = random.Random(4)
    lines = ["", " Up ", "uP", "É", "é", "a b", "a  b", "\tx\r", "X", "rare"] + [f"line {i}" for i in range(30)]
    texts = [None, "", "\n", *("\n".join(draw.choices(lines, k=draw.randint(1, 12))) for _ in range(120))]
    table = spark.createDataFrame(enumerate(texts), "doc_id long, text string")

    def key(line):
        return line.strip(" \t\n\x0b\f\r").encode().lower()

    docs = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    index = line_dedup.LineIndex(spark, str(tmp_path), min_documents=10, fanout=2)
    for part in range(7):
        index.add(table.where(F.col("doc_id") % 7 == part))
    assert index.settled and len(index.levels) > 1
    for r in line_dedup.drop_repeated_lines(table, index).collect():
        own = (texts[r["doc_id"]] or "").split("\n")
        kept = [x for x in own if docs[key(x)] < 10]
        assert (r["n_lines"], r["n_dropped"], r["text"]) == (len(own), len(own) - len(kept), "\n".join(kept))
    assert hashlib.sha256(b"").hexdigest() == spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]
    assert line_dedup.drop_repeated_lines(table.limit(0), index).count() == 0
