"""The artist co-play graph: artists linked when played in the same session.

The graph is never materialised as artist pairs: a session with m artists
would emit m^2 pairs, and one heavy listener's sessions can hold most
artists. Both algorithms run on the session-artist incidence table
(distinct (session_id, artist_id) of the fact) instead:

* the edge weight w(a, b) is the number of sessions holding both, so
  sum_b w(a, b) x(b) = sum over a's sessions of (sum of x in the session
  minus x(a)); a PageRank step is a per-session sum and a per-artist sum;
* connected components need no pairs either: a session links its artists to
  one of them.

Iterations cut their lineage with reliable checkpoints in the shared
checkpoint folder, so a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.numbering import dense_index
from playmart.session import cut_lineage

DAMPING = 0.85


def session_artists(fact: DataFrame) -> DataFrame:
    """Distinct (session_id, artist_id) pairs of song-play facts with an artist."""
    return (
        fact.where(F.col("artist_id").isNotNull() & F.col("session_id").isNotNull())
        .select("session_id", "artist_id")
        .distinct()
    )


def _node_table(incidence: DataFrame) -> DataFrame:
    """Per artist: sessions m, total edge weight W and 1/W (0 when W = 0)."""
    sizes = incidence.groupBy("session_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        incidence.join(sizes, "session_id")
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("m"), F.sum(F.col("_n") - 1).alias("w"))
        .select(
            "artist_id",
            "m",
            "w",
            F.when(F.col("w") > 0, 1.0 / F.col("w")).otherwise(F.lit(0.0)).alias("inv_w"),
        )
    )


def artist_coplay_rank(
    fact: DataFrame, tol: float = 1e-11, check_every: int = 5
) -> DataFrame:
    """Weighted PageRank (damping 0.85) of artists in the co-play graph.

    rank(a) = 0.15/N + 0.85 * (sum_b rank(b) w(a,b)/W(b) + sum over
    dangling b (W(b) = 0) of rank(b)/N), summing to 1. Dangling artists
    only ever receive the uniform share, so their total mass has the closed
    form D = 0.15 d / (N - 0.85 d) for d dangling artists; the others are
    iterated until their ranks are within ``tol``.

    Weights are symmetric, so the steps can be extrapolated by Chebyshev's
    method: the error shrinks to 0.56 of itself in each, not to 0.85.
    """
    incidence = cut_lineage(session_artists(fact))
    # Numbers take the place of the longer ids in what each step shuffles.
    numbers = dense_index(incidence, "artist_id", "artist")
    nodes = cut_lineage(_node_table(incidence).join(numbers, "artist_id"))
    counts = nodes.agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("w") == 0, F.lit(1))).alias("d")
    ).first()
    n, d = int(counts["n"]), int(counts["d"])
    if n == 0:
        return nodes.select("artist_id", F.lit(0.0).alias("rank"))
    dangling_mass = (1 - DAMPING) * d / (n - DAMPING * d)
    base = (1 - DAMPING) / n + DAMPING * dangling_mass / n
    # Sessions with a single artist link nobody.
    linked = incidence.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("session_id"))).where(F.col("_n") > 1)
    linked = linked.join(numbers, "artist_id").select("artist", "session_id", F.lit(None).cast("int").alias("own"))
    # A row of its own carries each artist's last ranks through a step, which
    # so reads them once, and the plan grows linearly between checkpoints.
    own_rows = nodes.where(F.col("w") > 0).select("artist", F.lit(None).cast("bigint").alias("session_id"), F.col("artist").alias("own"))
    # Kept dealt by artist, so that a step shuffles them once, by session.
    parts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    linked = linked.unionByName(own_rows).repartition(parts, "artist").persist()
    # Start from the weighted degree share of the remaining mass: the
    # undirected random walk's stationary vector, close to the damped one.
    total_w = nodes.agg(F.sum("w")).first()[0]
    start = F.col("w") / F.lit(float(total_w)) * F.lit(1.0 - dangling_mass)
    ranks = cut_lineage(nodes.where(F.col("w") > 0).select("artist", "inv_w", start.alias("rank"), start.alias("before")))
    rate = DAMPING / (1 + math.sqrt(1 - DAMPING**2))
    stretch = 1.0
    by_session = Window.partitionBy("session_id", "own")
    carried = ["inv_w", "rank", "before"]
    for i in count(1):
        shares = linked.join(ranks, "artist").select(
            "artist", "session_id", "own", (F.col("rank") * F.col("inv_w")).alias("c"),
            *[F.when(F.col("own").isNotNull(), F.col(c)).alias(c) for c in carried],
        )
        # What a's session offers a: the session's total minus a's own share.
        offered = shares.select("artist", (F.sum("c").over(by_session) - F.col("c")).alias("o"), *carried)
        sums = offered.groupBy("artist").agg(F.sum("o").alias("o"), *[F.max(c).alias(c) for c in carried])
        plain = F.lit(base) + DAMPING * F.col("o")
        ranks = sums.select(
            "artist", "inv_w", (F.col("before") + stretch * (plain - F.col("before"))).alias("rank"),
            F.col("rank").alias("before"),
        )
        stretch = 1 / (1 - DAMPING**2 * stretch / (2 if i == 1 else 4))
        if i % check_every == 0:
            ranks = cut_lineage(ranks)
            change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")))).first()[0] or 0.0
            if change * rate / (1 - rate) < tol:
                break
    linked.unpersist()
    named = ranks.join(nodes.select("artist", "artist_id"), "artist").select("artist_id", "rank")
    dangling = nodes.where(F.col("w") == 0).select(
        "artist_id", F.lit(dangling_mass / d if d else 0.0).alias("rank")
    )
    return named.unionByName(dangling)


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (src, dst): (node, component), named by its smallest node.

    Alternates two steps until the edges stay the same. The first links every
    node's greater neighbours to its smallest one, the second does so with the
    smaller neighbours. Paths halve each time, so the number of steps grows
    with the logarithm of the longest one. Nulls are not nodes.
    """
    swapped = F.col("dst").alias("src"), F.col("src").alias("dst")
    edges = cut_lineage(edges.select("src", "dst").where("src != dst"))
    stars, before = cut_lineage(edges.union(edges.select(*swapped)).where("src > dst").distinct()), None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if mark == before:
            return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
                stars.select("dst", "dst").distinct()
            )
        before = mark
        both = stars.union(stars.select(*swapped))
        least = both.groupBy("src").agg(F.min("dst").alias("least"))
        large = cut_lineage(
            both.join(least, "src")
            .where("dst > src")
            .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst"))
            .distinct()
        )
        least = large.groupBy("src").agg(F.min("dst").alias("least"))
        near = large.join(least, "src").where("dst > least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        stars = cut_lineage(near.union(least.select("src", "least")).distinct())


def artist_coplay_components(fact: DataFrame) -> DataFrame:
    """Connected component of every artist: the smallest artist_id reachable from it.

    Each session links its artists to the smallest of them, which connects
    just what the session's artist pairs would.
    """
    incidence = cut_lineage(session_artists(fact))
    least = incidence.groupBy("session_id").agg(F.min("artist_id").alias("dst"))
    edges = incidence.join(least, "session_id").select(F.col("artist_id").alias("src"), "dst")
    found = connected_components(edges).withColumnRenamed("node", "artist_id")
    artists = incidence.select("artist_id").distinct()
    return artists.join(found, "artist_id", "left").select(
        "artist_id", F.coalesce("component", "artist_id").alias("component_id")
    )
