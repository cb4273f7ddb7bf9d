"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    # Written first: a join of two plain shuffles can split a node with very many edges.
    return stored(edges.groupBy("high").agg(F.min("low").alias("lowest")), "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    near = both.join(_lowest_neighbours(both), "high").where("low > high")
    return near.select(F.col("low").alias("high"), F.least("high", "lowest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    lowest = _lowest_neighbours(edges)
    moved = edges.join(lowest, "high").where("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.unionByName(lowest.withColumnRenamed("lowest", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of each connected component.

    ``edges`` has two columns of comparable node ids; direction, repeats and
    self-loops do not matter.  Returns ``node, component`` for every node that
    is not itself the smallest of its component.  Alternates large-star and
    small-star steps until the edges stop changing, which takes a number of
    steps that grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    current = stored(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "edges")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())

    seen = state(current)
    while seen[0]:
        current = stored(_small_star(stored(_large_star(current).distinct(), "edges")).distinct(), "edges")
        now = state(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
