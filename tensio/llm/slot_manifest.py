"""Merkle manifest of a table: a hash tree per group of rows, and one over the groups' roots.

A tree is built level by level. The children of each parent are spread into as
many columns as a parent can have children (one conditional aggregate for each
slot). All slot columns together give the parent's hash; all but one are that
child's siblings. The way back down joins each parent to its own proof and
unfolds its slots, so every leaf gets its siblings up to the root.

Every level is an aggregation by (group, parent), so a group that holds most rows
is spread like any other. Levels are written below the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tensio.operators.staging import stage

FANOUT = 8
STEP = "struct<before: string, after: string>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 (hex) over all ``columns``: each as its number of UTF-8 bytes, a colon and its text; ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position`` (from 0, by ``order``) and ``size`` (number of rows) within each ``tree``.

    Rows are dealt into ranges of (tree, order). A row's position is its number
    in its range plus the rows of the ranges before, so no task holds a tree.
    """
    ranged, _ = stage(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "ranges")
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("count"))
    own = Window.partitionBy("tree")
    earlier = own.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"),
                           F.sum("count").over(own).alias("size"))
    inside = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    numbered = ranged.withColumn("inside", inside).join(starts, ["tree", "range"])
    nodes, _ = stage(numbered.select("tree", (F.col("start") + F.col("inside")).alias("position"), "size", "node"), "nodes")
    return nodes


def _levels(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The parents of each level with their children in ``slot0``, ``slot1``, ..., and ``(tree, digest)`` of the roots."""
    levels = []
    roots = [nodes.filter("size = 1").select("tree", F.col("node.digest").alias("digest"))]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        slot = F.col("position") % fanout
        spread = [F.max(F.when(slot == k, F.col("node"))).alias(f"slot{k}") for k in range(fanout)]
        parents = nodes.filter("size > 1").groupBy(
            "tree", F.floor(F.col("position") / fanout).alias("position"), F.ceil(F.col("size") / fanout).alias("size")).agg(*spread)
        digest = F.sha2(F.concat(*[F.coalesce(f"slot{k}.digest", F.lit("")) for k in range(fanout)]), 256)
        level, _ = stage(parents.withColumn("digest", digest), "level")
        levels.append(level)
        roots.append(level.filter("size = 1").select("tree", "digest"))
        nodes = level.select("tree", "position", "size", F.struct("digest").alias("node"))
        largest = -(-largest // fanout)
    return levels, reduce(DataFrame.union, roots)


def _proofs(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``node``, ``proof`` and ``top`` of every leaf.

    ``tops`` has, for each tree, the ``proof`` of its root and what to hand to
    all its leaves (``top``).
    """
    found = None
    for level in reversed(levels):
        parents = level.filter("size = 1").join(tops, "tree")
        if found is not None:
            parents = parents.unionByName(level.filter("size > 1").join(found.drop("node"), ["tree", "position"]))
        slots = [F.coalesce(f"slot{k}.digest", F.lit("")) for k in range(fanout)]
        children = F.array(*[F.struct(
            (F.col("position") * fanout + k).alias("position"), F.col(f"slot{k}").alias("node"),
            F.struct(F.concat(F.lit(""), *slots[:k]).alias("before"), F.concat(F.lit(""), *slots[k + 1:]).alias("after"))
            .alias("step")) for k in range(fanout)])
        found = parents.select("tree", F.explode(children).alias("child"), "proof", "top").filter(
            "child.node is not null").select("tree", "child.position", "child.node",
                                             F.concat(F.array("child.step"), "proof").alias("proof"), "top")
    alone = nodes.filter("size = 1").join(tops, "tree").select("node", "proof", "top")
    return alone if found is None else alone.union(found.select("node", "proof", "top"))


def manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
             group: str = "lang", order: str = "doc_id", carry: Sequence[str] = (), fanout: int = FANOUT) -> DataFrame:
    """One row per document: ``order``, ``leaf``, ``subroot``, ``root``, ``proof`` and the columns in ``carry``.

    ``leaf`` is the ``row_digest`` of ``columns``. Each ``group`` has a tree of
    its own, whose leaves ascend by ``order``; its root is ``subroot``. The
    subroots, by ascending group, are the leaves of the last tree, whose root is
    ``root``. In every tree each run of ``fanout`` nodes becomes the SHA-256 of
    their hex digests in a row, until one node remains. ``proof`` lists, from
    the leaf up, the siblings before and after the node as joined digests.

    A null group comes first and is a group of its own, and so does a null
    ``order`` within its group. Rows with equal ``order`` are sorted by leaf,
    so that repeated rows are interchangeable. Other columns are not read. An
    empty table gives an empty result. ``carry`` may not name a result column.
    """
    if clash := {order, "leaf", "subroot", "root", "proof"} & set(carry):
        raise ValueError(f"columns to carry have the names of results: {sorted(clash)}")
    name = F.col(group).cast("string")
    tree = F.struct(name.isNotNull().alias("named"), F.coalesce(name, F.lit("")).alias("name"))
    # a leaf's node also holds what the result shows of its row
    node = F.struct(row_digest(*columns).alias("digest"), F.col(order).alias("order"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    leaves, _ = stage(docs.select(tree.alias("tree"), node.alias("node")), "leaves")
    nodes = _numbered(leaves, ["node.order", "node.digest"])
    levels, subroots = _levels(nodes, fanout)
    upper = _numbered(subroots.select(F.lit(0).alias("tree"), F.struct("digest", "tree").alias("node")), ["node.tree"])
    upper_levels, roots = _levels(upper, fanout)
    whole = roots.select("tree", F.array().cast(f"array<{STEP}>").alias("proof"), F.struct("digest").alias("top"))
    tops, _ = stage(_proofs(upper, upper_levels, whole, fanout).select(
        "node.tree", "proof", F.struct(F.col("node.digest").alias("subroot"), F.col("top.digest").alias("root")).alias("top")), "tops")
    return _proofs(nodes, levels, tops, fanout).select(
        F.col("node.order").alias(order), F.col("node.digest").alias("leaf"), "top.subroot", "top.root", "proof",
        *[F.col("node.carried")[c].alias(c) for c in carry])


def siblings_digest(proof: str = "proof") -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(leaf: str = "leaf", proof: str = "proof") -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``; another root than the table's tells of a change."""
    return F.aggregate(proof, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
