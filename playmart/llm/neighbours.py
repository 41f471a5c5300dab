"""Nearest vectors by inner product, with collision-counting hashing.

Each vector is projected on many random lines, and every line keeps its values
sorted. A query looks at the values around its own on each line and counts how
often it meets each vector. Vectors met often enough are compared exactly. If
that leaves too few near ones, all windows grow by one factor, which stands for
hashing anew with wider buckets, and only the newly covered values are counted.

The largest inner product is the smallest distance once every vector gets one
more component that brings all of them to the same length. The search ends
when the wanted number of vectors lies within the radius that the windows
stand for: a vector at that distance meets the query on a line with a chance of
2 Phi(WIDTH) - 1, 68 %, well above the share ``threshold`` that is asked for.

Vectors are dealt to blocks by id, each with lines of its own; queries visit
every block, and the best of all blocks remain. No block or group of queries
exceeds a fixed size. Vectors that are null, empty, zero or not finite take no
part, nor do those without id or of another length than the query. Rows that
repeat an id count once, with the smallest vector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from playmart.session import cut_lineage

#: Half a window's width, as a multiple of the radius it stands for.
WIDTH = 1.0


class CollisionIndex:
    """Sorted projections of some vectors."""

    def __init__(self, vectors: np.ndarray, lines: int, seed: int = 11) -> None:
        self.vectors = vectors.astype(np.float64)
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.longest = squares.max()
        # One more component makes all vectors equally long.
        level = np.column_stack([self.vectors, np.sqrt(np.maximum(self.longest - squares, 0))])
        self.directions = np.random.default_rng(seed).standard_normal((level.shape[1], lines))
        values = level @ self.directions
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(values, self.order.T, axis=0).T.copy()

    def search(
        self, queries: np.ndarray, own: np.ndarray, k: int, threshold: float, growth: float
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, places and inner products of its ``k`` nearest vectors and some others.

        ``own`` holds the place of the query's own vector, or -1.
        """
        lines, n = self.values.shape
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        # The order of inner products stays the same if a query is scaled to the vectors' length.
        centres = (queries * (np.sqrt(self.longest) / lengths)[:, None]) @ self.directions[:-1]
        low = np.stack([np.searchsorted(v, c) for v, c in zip(self.values, centres.T)], axis=1)
        high, met = low.copy(), np.zeros((len(queries), n), np.uint16)
        score = np.full((len(queries), n), -np.inf)
        score[own >= 0, own[own >= 0]] = np.nan
        # Smaller windows than a few queries need would be of no use to most others.
        few = np.linspace(0, len(queries) - 1, min(16, len(queries)), dtype=int)
        products = np.sort(queries[few] / lengths[few, None] @ self.vectors.T, axis=1)[:, -min(k + 1, n)]
        radius = np.sqrt(2 * self.longest - 2 * np.sqrt(self.longest) * np.median(products)) + 1e-9
        active = np.arange(len(queries))
        while len(active):
            edges = centres[active].T
            wide = [np.searchsorted(v, c - WIDTH * radius) for v, c in zip(self.values, edges)]
            wider = [np.searchsorted(v, c + WIDTH * radius, "right") for v, c in zip(self.values, edges)]
            # Squared distance of two vectors of equal length: twice that length less twice their product.
            reach = (2 * self.longest - radius**2) / 2 / np.sqrt(self.longest)
            done = np.zeros(len(active), bool)
            for i, (q, a, b) in enumerate(zip(active, np.stack(wide, axis=1), np.stack(wider, axis=1))):
                rings = [o[x:y] for o, x, y in zip(self.order, a, low[q])] + [o[x:y] for o, x, y in zip(self.order, high[q], b)]
                met[q] += np.bincount(np.concatenate(rings), minlength=n).astype(np.uint16)
                low[q], high[q] = a, b
                fresh = np.flatnonzero((met[q] >= threshold * lines) & (score[q] == -np.inf))
                score[q, fresh] = self.vectors[fresh] @ queries[q]
                near = np.count_nonzero(score[q] >= reach * lengths[q])
                done[i] = near >= min(k, n - (own[q] >= 0)) or (b - a).min() == n
            active, radius = active[~done], radius * growth
        return [self._best(query, s, k) for query, s in zip(queries, score)]

    def _best(self, query: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best places by a first score, all near ties included, with exact inner products."""
        found = np.flatnonzero(score > -np.inf)
        if len(found) > k:
            last = np.partition(score[found], -k)[-k]
            found = found[score[found] >= last - 1e-9 * (1 + abs(last))]
        # Summed row by row, equal vectors get equal products.
        return found, (self.vectors[found] * query).sum(axis=1)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    k: int = 20,
    lines: int = 32,
    threshold: float = 0.55,
    growth: float = 1.1,
    block_size: int = 5_000,
) -> DataFrame:
    """The ``k`` nearest other vectors of each query: (query_id, rank, vec_id, score).

    Ranks start at 1, and ties go to the smaller id. ``score`` is the inner
    product in double precision.
    """
    values = F.col(embedding).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(
        F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & finite & F.exists(values, lambda x: x != 0)
    )
    stored = cut_lineage(
        valid.groupBy(F.col(vec_id).alias("vec_id")).agg(F.min(embedding).alias("vector"), F.max(is_query).alias("asks"))
    ).withColumn("length", F.size("vector"))
    counts = stored.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = (max(1, -(-n // block_size)) for n in counts)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    rows = stored.select("length", block.alias("block"), "vec_id", "vector").withColumn("group", every(groups))
    queries = stored.where("asks").select("length", group.alias("group"), "vec_id", "vector").withColumn("block", every(blocks))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(block) and len(asked):
            ids = np.sort(block["vec_id"].to_numpy())
            index = CollisionIndex(np.stack(block.sort_values("vec_id")["vector"]), lines)
            for some in range(0, len(asked), 256):
                names = asked["vec_id"].to_numpy()[some : some + 256]
                queries = np.stack(asked["vector"][some : some + 256]).astype(np.float64)
                at = np.minimum(np.searchsorted(ids, names), len(ids) - 1)
                own = np.where(ids[at] == names, at, -1)
                for name, (place, score) in zip(names, index.search(queries, own, k, threshold, growth)):
                    best = np.lexsort((ids[place], -score))[:k]
                    found.append(pd.DataFrame({"query_id": name, "vec_id": ids[place[best]], "score": score[best]}))
        return pd.concat(found[1:] or found)

    kind = vectors.schema[vec_id].dataType.simpleString()
    cell = ["length", "block", "group"]
    met = rows.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInPandas(search, f"query_id {kind}, vec_id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
