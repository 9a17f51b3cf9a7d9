"""Connected components of a graph given as an edge table.

Each pass replaces the edges by shorter ones towards the smallest node around
(first for the larger neighbours of every node, then for the smaller ones),
until every component is a star around its smallest node. All steps are joins
and ``min`` aggregations, so a node with very many neighbours is spread and
pre-aggregated like any other key, and nothing is gathered on the driver. The
edges of each pass are written below the shared checkpoint folder and read
back, so a lost executor redoes one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensio.operators.staging import stage, unstage


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to the smallest node near it."""
    around = edges.select("u", "v")
    if larger:
        around = around.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = around.join(least, "u")
    if larger:
        moved = joined.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.filter("u <> m").select("u", F.col("m").alias("v")))
    return moved.filter("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (integral columns ``u`` and ``v``).

    ``root`` is the smallest node of the node's component. Rows with a null
    end and loops are ignored, repeated edges count once, and an empty table
    gives an empty result.
    """
    now, path = stage(edges.filter("u <> v").select("u", "v").distinct(), "edges")
    before = None
    while True:
        # equal sums over equal counts of hashed edges: the edge set no longer changes
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        shorter, new_path = stage(_towards_smallest(_towards_smallest(now, True), False), "edges")
        unstage(now, path)
        now, path = shorter, new_path
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
