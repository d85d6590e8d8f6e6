"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cladeworks.llm.frames import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Hook every larger neighbour of a node onto the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hook a node and its smaller neighbours onto the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    hooked = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return hooked.union(least.select("high", F.col("least").alias("low"))).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node above its root.

    ``edges`` has integer columns ``high`` and ``low``. The rounds grow with the
    logarithm of the component size, and every round is kept in the checkpoint folder.
    """
    edges = saved(edges.where("high <> low").select(F.greatest("high", "low").alias("high"),
                                                    F.least("high", "low").alias("low")).distinct())
    state = None
    while True:
        edges = saved(_small_star(_large_star(edges)))
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.toDF("node", "root")
        state = found
