"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkiln.streaming.common import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates two star operations until nothing changes: first all larger neighbours of a node are hung on its
    smallest neighbour, then the node and its smaller neighbours are. The number of edges never grows, and hot nodes
    only take part in aggregates and joins, never in a list. Nodes may be numbers or texts. Self-loops and repeated
    edges are fine; a node that has only self-loops is left out, and an empty table gives an empty result.
    """
    node, root = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    now = written(edges.where("a <> b").select(node, root).distinct(), "components")
    state = _state(now)
    while state[0]:
        both = now.union(now.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("node"), F.col("m").alias("root"))
        now = written(small.where("node <> root").distinct(), "components")
        before, state = state, _state(now)
        if state == before:
            break
    stars = now.select("node", F.col("root").alias("component"))
    return stars.union(now.select("root", "root").distinct())
