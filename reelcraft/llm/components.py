"""Connected components of a link table that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcraft.llm.tables import land


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Return ``(node, component)`` for every node of ``links``.

    ``component`` is the smallest node reachable. Links are undirected; loops
    and repeats are ignored, and a link with a null end joins nothing. An empty
    table gives an empty result.

    Every round moves each link's lower end to the smallest neighbour of that
    end, then hangs a node's remaining neighbours under its smallest one, until
    only stars are left. Both steps are a minimum per node followed by a join
    against one row per node, so a node with very many links is pre-aggregated
    and its rows can be split over tasks.
    """
    links = (links.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .distinct())
    links = land(links, "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(links.select("v", "v").distinct()))
        seen = state
        lowest = links.groupBy("u").agg(F.min("v").alias("low"))
        lifted = (links.join(lowest.withColumnRenamed("u", "v"), "v", "left")
                  .select("u", F.coalesce("low", "v").alias("v")).distinct())
        lifted = land(lifted, "links")
        lowest = lifted.groupBy("u").agg(F.min("v").alias("low"))
        rest = (lifted.join(lowest, "u").where(F.col("v") != F.col("low"))
                .select(F.col("v").alias("u"), F.col("low").alias("v")))
        links = land(rest.union(lowest).distinct(), "links")
