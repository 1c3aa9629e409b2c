"""How many hosts and mounts each rule would flag at every possible threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.points import dedupe_points
from fleetlens.operators.ranges import running_totals


def threshold_impact(points: DataFrame, rules: DataFrame) -> DataFrame:
    """``hosts`` and ``series`` with a point at or above each value that a rule's item takes.

    ``rules`` are rows of check settings; those without a threshold don't count.  A host is
    flagged at all thresholds up to its highest value, so it counts once, at that value, and the
    counts add up from the highest threshold down.
    """
    by_rule = dedupe_points(points).join(
        rules.where("threshold is not null").select("section", "item", "by_tag"), "item").where(
        ~F.coalesce("by_tag", F.lit(False)) | F.col("item_tag").isNotNull())
    series = by_rule.groupBy("section", "host", "item_tag").agg(F.max("item_value").alias("threshold"))
    hosts = series.groupBy("section", "host").agg(F.max("threshold").alias("threshold"))
    count = lambda rows, host, one: rows.select(
        "section", "threshold", F.lit(host).cast("long").alias("hosts"),
        F.lit(one).cast("long").alias("series"))
    values = by_rule.select("section", F.col("item_value").alias("threshold")).distinct()
    highest = count(values, 0, 0).union(count(series, 0, 1)).union(count(hosts, 1, 0)).groupBy(
        "section", "threshold").agg(F.sum("hosts").alias("hosts"), F.sum("series").alias("series"))
    return running_totals(highest, [F.col("section"), F.desc("threshold")], ["hosts", "series"],
                          ["section"])
