"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklore.session import stored_table


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of each node onto the smallest of them: those above the node for a
    large star, those below it and the node itself for a small one."""
    both = edges if not large else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = both.join(least, "a")
    if large:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select("a", F.col("least").alias("b"))
    return (joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)
            .where("a <> b").distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node hangs on one other, on which nothing else depends."""
    twice = edges.groupBy("a").count().where("count > 1").select("a")
    between = edges.select("a").join(edges.select(F.col("b").alias("a")), "a", "left_semi")
    return twice.unionByName(between).isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (a, b: long) can reach: node, root. A smallest
    node is its own root. Large and small stars alternate until only stars are left."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = stored_table(edges, "edges")
    while not _all_stars(edges):
        edges = stored_table(_star(_star(edges, large=True), large=False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
