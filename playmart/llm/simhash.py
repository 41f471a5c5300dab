"""Near-duplicate documents by SimHash, linked through vantage-point trees.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
shingles. Two documents are linked if their fingerprints differ in few bits,
and groups are what links connect.

Links are found in trees over parts of the fingerprint. With ``r`` differing
bits at most, one of ``p`` equal parts differs in at most ``r // p`` bits. For
each part, vantage points split the fingerprints level by level into near and
far ones, which gives shards of near equal size. By the triangle inequality, a
fingerprint close to a boundary may have partners on both sides, and only such
ones are also sent across. Inside a shard whole fingerprints are compared, so
the links are exact.

Equal fingerprints are one node of the graph, so copies cost nothing beyond
their fingerprint. A shard that holds too many fingerprints, such as a large
group of near copies, is dealt in cells to several tasks. A cell reports which
fingerprints hang together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from playmart.operators.graph import connected_components
from playmart.session import cut_lineage

PARTS = 3
#: Fingerprints that a shard has at least, on average, and those that one side of a cell may have.
SHARD_SIZE, CELL_SIDE = 2_000, 40_000


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included; 0 if it has no words.

    Words are what ASCII white space separates, with A-Z in lower case. A bit
    is set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = map(slice, starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s], seed) for s in spans), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].byteswap().view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int("".join("1" if v else "0" for v in 2 * votes > n), 2)


def fingerprints(documents: DataFrame, key: str, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """One row per document: (key, fingerprint as a signed long)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            prints = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["key", "fingerprint"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(work, f"key {kind}, fingerprint long")


def _parts(bits: np.ndarray) -> list[np.ndarray]:
    """The fingerprints cut into ``PARTS`` runs of bits."""
    edges = [round(i * 64 / PARTS) for i in range(PARTS + 1)]
    return [(bits >> np.uint64(a)) & np.uint64((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]


def _shards(part: np.ndarray, bits: int, levels: int, radius: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, shards and whether it is the row's own shard; the others, all after it, may hold a partner.

    A shard is a path of near and far sides, one bit for each vantage point.
    """
    vantage = np.random.default_rng(seed).integers(0, 1 << bits, levels, dtype=np.uint64)
    rows, own = np.arange(len(part)), np.zeros(len(part), np.int64)
    path = own.copy()
    for point in vantage:
        distance = np.bitwise_count(part[rows] ^ point).astype(np.int64)
        far = (distance > bits // 2).astype(np.int64)
        # A partner is at most ``radius`` nearer or farther, which may be on the other side.
        other = ((distance + np.where(far, -radius, radius)) > bits // 2) != far
        path, own = path * 2 + far, own * 2 + far
        rows, path, own = (
            np.concatenate([rows, rows[other]]),
            np.concatenate([path, path[other] ^ 1]),
            np.concatenate([own, own[other]]),
        )
    kept = path >= own
    return rows[kept], path[kept], path[kept] == own[kept]


def _joined(prints: np.ndarray, resident: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint linked to another, itself and the smallest one it hangs together with."""
    linked = np.zeros(len(prints), bool)
    for at in np.array_split(np.flatnonzero(resident), max(1, resident.sum() * len(prints) >> 22)):
        near = np.bitwise_count(prints[at, None] ^ prints[None, :]) <= max_bits
        some = near.sum(axis=1) > 1
        linked |= near[some].any(axis=0)
    left = np.sort(prints[linked])
    nodes, roots = [], []
    while len(left):
        root, front, left = left[0], left[:1], left[1:]
        while len(front):
            nodes.append(front)
            roots.append(np.full(len(front), root))
            reached = np.zeros(len(left), bool)
            for some in np.array_split(front, max(1, len(front) * len(left) >> 22)):
                reached |= (np.bitwise_count(some[:, None] ^ left[None, :]) <= max_bits).any(axis=0)
            front, left = left[reached], left[~reached]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *nodes]), np.concatenate([none, *roots])


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has the column fingerprint, without repeats, and must be stored or checkpointed.
    """
    levels = max(0, int(np.log2(max(1, prints.count()) / SHARD_SIZE)))
    radius = max_bits // PARTS

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch["fingerprint"].to_numpy()
            for i, part in enumerate(_parts(found.view(np.uint64))):
                bits = round((i + 1) * 64 / PARTS) - round(i * 64 / PARTS)
                rows, shard, own = _shards(part, bits, levels, radius, i)
                yield pd.DataFrame({"shard": shard * PARTS + i, "fingerprint": found[rows], "resident": own})

    spread_out = cut_lineage(prints.select("fingerprint").mapInPandas(spread, "shard long, fingerprint long, resident boolean"))
    sides = spread_out.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / CELL_SIDE).cast("int").alias("sides"))
    side = F.pmod(F.xxhash64("fingerprint"), F.col("sides")).cast("int")
    cells = (
        spread_out.join(sides, "shard")
        .withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
        .withColumn("a", F.least("side", "other"))
        .withColumn("b", F.greatest("side", "other"))
    )

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        found = cell["fingerprint"].to_numpy().view(np.uint64)
        node, root = _joined(found, cell["resident"].to_numpy(), max_bits)
        apart = node != root
        return pd.DataFrame({"src": node[apart].view(np.int64), "dst": root[apart].view(np.int64)})

    return cells.groupBy("shard", "a", "b").applyInPandas(link, "src long, dst long").distinct()


def near_duplicate_groups(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: (doc_id, fingerprint as a signed long, component_id).

    ``component_id`` is the smallest ``doc_id`` of the document's group. Texts
    without words have fingerprint 0 and are linked like any other.
    """
    found = cut_lineage(fingerprints(documents, doc_id, text, shingle_words))
    nodes = cut_lineage(found.groupBy("fingerprint").agg(F.min("key").alias("least")))
    groups = connected_components(near_links(nodes, max_bits))
    labelled = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    names = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(names, "fingerprint").select(F.col("key").alias("doc_id"), "fingerprint", "component_id")
