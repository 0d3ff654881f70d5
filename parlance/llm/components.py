"""Connected components of a large graph as repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlance.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node: columns ``node``, ``root``.

    ``edges`` has two long columns ``u`` and ``v``; direction, repeats and
    loops do not matter, rows with a null are ignored. No edges give no rows.

    Each round hangs all neighbours of a node onto the smallest one among
    them, first the larger neighbours, then the smaller ones, until every
    component is a star. Rounds grow with the logarithm of the longest path.
    A node with very many neighbours only ever meets one row in each join,
    so its rows can be split over tasks. Every round is checkpointed.
    """
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = materialize(edges)
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if before == state or state[0] == 0:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = materialize(small.where("u <> v").distinct())
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return materialize(roots.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
