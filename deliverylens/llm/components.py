"""Connected components of a graph given as edges, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node each node of ``edges`` (a, b) can reach: node, component_id.

    Every round hangs all larger neighbours of a node on its smallest neighbour,
    then all smaller ones, until the edges form stars.  A node with very many
    neighbours contributes one minimum per task, not a collected list.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a")
        hung = (
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
            .union(low.select("a", F.col("low").alias("b")))
            .distinct()
        )
        hung = saved(hung)
        # Stars: no centre hangs on another node, so another round would change nothing.
        if hung.join(hung.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return hung.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        edges = hung
