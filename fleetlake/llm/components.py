"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has two columns of node ids in any direction; nodes without a link to
    another do not appear.  Each step hangs the larger neighbours of every node on its
    smallest one, then the smaller ones, until every node hangs on its
    component's smallest.  Long chains shorten by half or more in a step.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges = edges.checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        larger = both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        moved = larger.join(lowest, "u").filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = moved.union(lowest.select("u", "low")).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = now
