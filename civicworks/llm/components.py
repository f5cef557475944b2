"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicworks.llm.common import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach.

    Returns ``node, root`` for the nodes that have an edge to another node. Each round points the larger neighbours
    of a node, then the smaller ones, at its smallest neighbour, until the edges form stars. A node with very many
    edges only meets its own minimum in a join, so no group is gathered in one task. The joins are merged, not broadcast:
    a broadcast table is built in the driver, and these grow with the graph.
    """
    edges = stored(edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), job)
    seen = _state(edges)
    while True:
        both = edges.union(edges.selectExpr("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least.hint("merge"), "a").selectExpr("b a", "m b")
        smaller = stored(larger.where("a <> b").distinct(), job)
        least = smaller.groupBy("a").agg(F.min("b").alias("m"))
        ends = F.explode(F.array("a", "b")).alias("a")
        moved = smaller.join(least.hint("merge"), "a").select(ends, F.col("m").alias("b"))
        edges = stored(moved.where("a <> b").distinct(), job)
        state = _state(edges)
        if state == seen:
            return edges.selectExpr("a node", "b root")
        seen = state
