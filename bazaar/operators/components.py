"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import materialise


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("u").alias("centre")).agg(F.min("v").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, root) for every vertex of ``edges`` (columns u, v); root is the smallest vertex that it reaches.

    Alternates two steps until nothing changes: every vertex hands its larger
    neighbours, then its smaller ones, to the smallest of them.  Stars grow and
    merge, so chains of any length settle in a logarithmic number of steps, and
    no vertex's neighbours are ever gathered in one place."""
    stars = materialise(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "components")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if state == before:
            return stars.select(F.col("u").alias("vertex"), F.col("v").alias("root")).union(
                stars.select("v", "v").distinct())
        before = state
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_least(both), F.col("u") == F.col("centre")).where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct())
        near = large.join(_least(large), F.col("u") == F.col("centre"))
        stars = materialise(near.select("u", F.col("least").alias("v"))
                            .union(near.where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))).distinct(), "components")
