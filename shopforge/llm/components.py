"""Connected components of a links table by star contraction: joins and minima only, no group is gathered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopforge.session import materialize


def _minima(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node that has a link to another one; ``root`` is the smallest node reachable.

    Each round ties every larger neighbour of a node to the smallest node around it, then every node's
    smaller neighbours to the smallest among them. The number of rounds grows with the logarithm of the
    number of nodes, also for long chains. Null ends and self-links are ignored; repeated links do no harm.
    """
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    edges = materialize(edges.where("u is not null and v is not null and u > v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        around = _minima(both).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(around, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        below = large.join(_minima(large), "u")
        small = below.select("u", F.col("m").alias("v")).unionByName(
            below.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = materialize(small.distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
