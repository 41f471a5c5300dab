"""A Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each.

Rows are the leaves of one tree per group. A leaf is the digest of the row's
fields; every run of ``FANOUT`` nodes gets a parent, the digest of theirs put
together, until one node is left, the group's subroot. The subroots are the
leaves of a last tree, whose top is the root of the dataset.

Nodes carry the interval of leaf ranks that they cover. A node's parent is the
one on the next level, in the same bucket of ranks, whose interval holds its
own; its siblings are what the parent covers beyond it. What lies above a node
is worked out once for all leaves under it, from the top down.

Digests are SHA-256 in lower-case hex. A field enters with its length, and null
as a dash, so that no two rows are written alike. Groups and leaves ascend,
null first, texts by their UTF-8 bytes; rows that tie are ordered by digest. A
lone leaf is its tree's top. An empty table has no root and no proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from playmart.llm.frames import broadcast_if_small, rank_rows
from playmart.session import cut_lineage

FANOUT = 8
#: What lies beside the nodes on the way up: digests to the left and to the right, level by level.
PATH = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its byte length, a colon and its text, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _together(nodes: Column) -> Column:
    """The digests of some nodes in one text."""
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _parents(nodes: DataFrame, span: int) -> DataFrame:
    """The nodes that cover up to ``span`` leaves, each with its children in order."""
    children = F.array_sort(F.collect_list(F.struct("first", "last", "digest")))
    parents = (
        nodes.where(F.col("size") * FANOUT > span)
        .groupBy("tree", "size", F.expr(f"first div {span}").alias("bucket"))
        .agg(children.alias("children"))
    )
    return parents.select(
        "tree", "size", F.col("children")[0]["first"].alias("first"), F.element_at("children", -1)["last"].alias("last"),
        F.sha2(_together(F.col("children")), 256).alias("digest"), "children",
    )


def _attach(nodes: DataFrame, parents: DataFrame, span: int) -> DataFrame:
    """``nodes`` with the top of their tree and their path to it, taken from their parents."""
    up = parents.select(
        F.col("tree").alias("up_tree"), F.col("first").alias("up_first"), F.col("last").alias("up_last"),
        F.col("children").alias("up_children"), F.col("top").alias("up_top"), F.col("path").alias("up_path"),
    )
    inside = (
        nodes["tree"].eqNullSafe(up["up_tree"])
        & (F.floor(nodes["first"] / span) == F.floor(up["up_first"] / span))
        & (nodes["first"] >= up["up_first"])
        & (nodes["last"] <= up["up_last"])
    )
    beside = F.struct(
        _together(F.filter("up_children", lambda n: n["last"] < F.col("first"))).alias("left"),
        _together(F.filter("up_children", lambda n: n["first"] > F.col("last"))).alias("right"),
    )
    return nodes.join(up, inside, "left").select(
        *nodes.columns,
        F.coalesce("up_top", "digest").alias("top"),
        F.coalesce(F.concat(F.array(beside), "up_path"), F.array().cast(PATH)).alias("path"),
    )


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the ``top`` of their tree and the ``path`` of siblings up to it.

    ``leaves`` has (tree, size, first, last, digest) and any other columns:
    ``first`` and ``last`` are both the leaf's rank in its tree of ``size`` leaves.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes, span = [], leaves, FANOUT
    while span < largest * FANOUT:
        levels.append((span, cut_lineage(_parents(nodes, span))))
        nodes, span = levels[-1][1], span * FANOUT
    above = None
    for (span, nodes) in [*reversed(levels), (1, leaves)]:
        if above is None:
            nodes = nodes.withColumn("top", F.col("digest")).withColumn("path", F.array().cast(PATH))
        else:
            nodes = _attach(nodes, above, span * FANOUT)
        above = nodes
    return above


def build_manifest(rows: DataFrame, group: str, order: str, digest: str = "digest") -> DataFrame:
    """``rows`` with their group's ``subroot``, the ``root`` of all, and the ``path`` from the row to it.

    ``rows`` holds the ``digest`` of each row, as ``row_digest`` makes it. Its
    columns named like the three added ones are replaced.
    """
    carried = F.struct(*rows.columns).alias("row")
    leaves = rank_rows(rows.select(F.col(group).alias("tree"), F.col(order).alias("at"), F.col(digest).alias("digest"), carried), "tree", ["at", "digest"])
    leaves = leaves.select("tree", "size", F.col("rank").alias("first"), F.col("rank").alias("last"), "digest", "row")
    proved = prove(leaves)
    subroots = cut_lineage(proved.where("first = 0").select("tree", F.col("top").alias("digest")))
    trees = rank_rows(subroots.select(F.lit(0).alias("all"), "tree", "digest"), "all", ["tree"])
    trees = prove(trees.select(F.col("all").alias("tree"), "size", F.col("rank").alias("first"), F.col("rank").alias("last"), "digest", F.col("tree").alias("group")))
    trees = broadcast_if_small(cut_lineage(trees.select("group", F.col("top").alias("root"), F.col("path").alias("on"))))
    found = proved.join(trees, proved["tree"].eqNullSafe(trees["group"]))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("subroot", "root", "path")]
    return found.select(*kept, F.col("top").alias("subroot"), "root", F.concat("path", "on").alias("path"))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["left"], p["right"])), ""), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to; a changed row leads to another one than its dataset's."""
    return F.aggregate(path, digest, lambda below, p: F.sha2(F.concat(p["left"], below, p["right"]), 256))
