"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links(a, b)``.

    Alternates two steps until nothing changes: first each node hands its larger neighbours to
    its smallest one, then its smaller neighbours.  Paths shorten by half or more each time.
    Nodes are longs; links of a node to itself, repeated links and null ends don't matter.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .where("high != low").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
                          ).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        before = state
        both = edges.toDF("node", "other").union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        edges = both.where("other > node").join(least, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        edges = saved(edges.join(least, "high").select(
            F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
            .alias("high"), F.col("least").alias("low")).distinct(), "links")
