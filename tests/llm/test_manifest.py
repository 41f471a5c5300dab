"""Merkle manifests against a plain recursive tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from playmart.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def top_and_siblings(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree and, for each leaf, its siblings on each level."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    runs = [leaves[i : i + 8] for i in range(0, len(leaves), 8)]
    top, above = top_and_siblings([digest(*run) for run in runs])
    return top, [["".join(run[:j] + run[j + 1 :]), *above[i]] for i, run in enumerate(runs) for j in range(len(run))]


def expected(rows) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0], digest(*map(field, row[:3]))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [top_and_siblings([leaf for *_, leaf in sorted(groups[g], key=lambda r: (r[0], r[1] or 0, r[2]))]) for g in order]
    root, last = top_and_siblings([t[0] for t in trees])
    found = {}
    for group, (subroot, paths), on in zip(order, trees, last):
        leaves = sorted(groups[group], key=lambda r: (r[0], r[1] or 0, r[2]))
        for (_, doc_id, leaf), path in zip(leaves, paths):
            found.setdefault((doc_id, group, leaf), set()).add((subroot, root, digest(*path, *on)))
    return found


FIELDS = "doc_id long, lang string, text string, root string"


@pytest.mark.parametrize("groups", [1, 11])
def test_proofs_equal_a_plain_tree(spark, groups):
    names = [None, "", "é", "z", "aa", "a", "B", "b", "10", "9", "-"][-groups:]
    rows = [(i * 7 % 601, names[i % groups if i % 3 else 0], None if i % 5 == 0 else f"text é {i}") for i in range(600)]
    rows += [(5000, "lone", ""), (5000, "lone", "")] if groups > 1 else []
    rows += [(None, names[0], "no id"), (3, names[0], "other text of an id")]
    table = spark.createDataFrame([(*r, "old") for r in rows], FIELDS).repartition(5)
    table = table.withColumn("digest", manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    proved = manifest.build_manifest(table, "lang", "doc_id")
    found = proved.withColumn("proof", manifest.proof_digest(F.col("path"))).withColumn("top", manifest.fold(F.col("digest"), F.col("path")))
    want, got = expected(rows), found.collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["subroot"], r["root"], r["proof"]) in want[r["doc_id"], r["lang"], r["digest"]]
        assert r["top"] == r["root"]
    changed = found.withColumn("top", manifest.fold(F.sha2(F.lit("changed"), 256), F.col("path")))
    assert changed.where("top = root").count() == 0


def test_one_row_is_its_own_root_and_none_has_none(spark):
    table = spark.createDataFrame([(1, None, None, "x")], FIELDS).withColumn("digest", manifest.row_digest(F.col("doc_id"), F.col("text")))
    row = manifest.build_manifest(table, "lang", "doc_id").first()
    assert row["root"] == row["subroot"] == row["digest"] == digest("1:1-")
    assert row["path"] == []
    assert manifest.build_manifest(table.where("doc_id = 2"), "lang", "doc_id").count() == 0
