"""Connected components of an undirected graph, all of it in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeo.sources.sinks import stage


def _linked_to_least(pairs: DataFrame) -> DataFrame:
    """For (node, other): links the others and the node to the least of them all."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return pairs.join(least, "node").select("node", "other", "least")


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node hangs on one other, which itself hangs on none."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("up")),
                                          F.struct(F.col("other").alias("id"), F.lit(0).alias("up")))).alias("end")).select("end.*")
    return ends.groupBy("id").agg(F.sum("up").alias("ups"), F.min("up").alias("low")).where("ups > 1 OR (ups = 1 AND low = 0)").isEmpty()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, root) for every node of ``links``; root is the smallest id of its component.

    Alternates two steps until each component is a star: link all larger
    neighbours of a node to its least neighbour, then do so with the smaller
    ones. Long chains shrink by half or more each time, and no step multiplies
    the links.
    """
    edges = stage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node != other").distinct(), "links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        edges = (_linked_to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .where("node != other").distinct())
        spread = _linked_to_least(edges)
        edges = stage(spread.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
                      .where("node != other").distinct(), "links")
    return edges.select(F.col("node").alias("id"), F.col("other").alias("root")).unionByName(
        edges.select(F.col("other").alias("id"), F.col("other").alias("root")).distinct())
