"""Connected components of an undirected graph by alternating stars.

The large star ties every neighbour above a node to the smallest node near it;
the small star does the same for the neighbours below.  Repeating both turns each
component into one star around its smallest node, in few rounds even for long
chains.  A node with very many neighbours is only ever reduced to a minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirestar.operators.stage import Stager


def _tie(pairs: DataFrame) -> DataFrame:
    """``node, other`` pairs joined with the smallest node near ``node``."""
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return pairs.join(least, "node")


def star_components(edges: DataFrame, stage: Stager | None = None) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)`` but the smallest of
    each component, which is its ``component``.  Loops and repeated edges do no
    harm; nulls are not allowed."""
    stage = stage or Stager(edges.sparkSession)
    stars = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                               F.least("a", "b").alias("other")).distinct(), "edges")
    before = None
    while True:
        state = stars.agg(F.count("node"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
                          ).first()
        if state == before or state[0] == 0:
            return stars.withColumnRenamed("other", "component")
        before = state
        both = stars.union(stars.select("other", "node"))
        large = (_tie(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")))
        tied = _tie(large.distinct())
        small = (tied.select(F.explode(F.array("node", "other")).alias("node"),
                             F.col("least").alias("other")).where("node <> other"))
        stars = stage(small.distinct(), "stars")
