"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import ensure_rdd_checkpoint_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node``, ``component`` (smallest node reachable) for every linked node but the smallest.

    ``links`` has two long columns; direction, repeats and self-links do not
    matter, and rows with a null are left out.  Alternates large-star and
    small-star contraction: every node hands its neighbours over to the smallest
    one, until each component is a star.  The number of rounds grows with the
    logarithm of the component's size.  Neighbour lists are never collected, and
    every round is checkpointed.
    """
    ensure_rdd_checkpoint_dir(spark)
    a, b = (F.col(c) for c in links.columns[:2])
    edges = (links.filter(a != b)
                  .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)).alias("n"),
                          F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if state["n"] == 0 or state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.join(smallest, "u").filter("v > u")
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    handed = edges.join(smallest, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return handed.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
