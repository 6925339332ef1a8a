"""Connected components of an edge table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlab.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node``, ``component``.

    ``edges`` has long columns ``a`` and ``b``.  Each round hangs the larger
    neighbours of a node, then the smaller ones, on the smallest
    neighbour (large-star and small-star).  The number of rounds grows with
    the logarithm of the longest path, and the number of edges never grows.
    Edges from a node to itself give a row; no edges give an empty table.

    The smallest neighbours are written before they are joined.  Both sides of
    the join are then plain shuffles, and Spark can split a node with very
    many neighbours over several tasks.
    """
    state = written(_down(edges), "components")
    mark = None
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b >= a").join(written(low, "lowest"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = written(_down(large), "large-stars")
        low = written(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = large.join(low, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.toDF("a", "b"))
        state = written(_down(small), "components")
        seen = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return state.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
        mark = seen


def _down(edges: DataFrame) -> DataFrame:
    """Edges from the larger to the smaller node, each once."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
