"""Connected components of a graph given as an edge table.

Star contraction: every round links each vertex's larger neighbours to the
smallest vertex it knows, then does the same for smaller neighbours.  Chains
shrink by a constant factor per round, so the number of rounds grows with the
logarithm of the longest chain; the loop ends when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.session import checkpoint


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free digest of an edge table."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every vertex that has an edge to another one.

    ``component`` is the smallest vertex reachable.  Edges may come in either
    direction, repeated or as self-loops; rows with a null end are ignored.
    """
    a, b = F.col(src), F.col(dst)
    stars = checkpoint(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = _state(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # The least known vertex per vertex is written out, so the join below
        # has two plain shuffles whose hot vertices can be split.
        least = checkpoint(both.groupBy("a").agg(F.min("b").alias("m"))
                           .select("a", F.least("a", "m").alias("m")))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(small, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = checkpoint(moved.unionByName(small.withColumnRenamed("m", "b")).distinct())
        before, state = state, _state(stars)
        if state == before:
            break
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
