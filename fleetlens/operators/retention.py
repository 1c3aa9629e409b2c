"""Old points replaced by summaries per series and time bucket."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import bucket_start, ts
from fleetlens.operators.points import SERIES_KEY
from fleetlens.operators.store import replace_partitions, stored_points
from fleetlens.operators.versions import committed

SUMMARIES = ("host STRING, item STRING, item_tag STRING, bucket TIMESTAMP, points BIGINT, "
             "min_value DOUBLE, max_value DOUBLE, total DOUBLE, last_time TIMESTAMP, "
             "last_value DOUBLE")


def compact(spark: SparkSession, path: str, as_of: datetime, keep: timedelta, width: timedelta
            ) -> None:
    """Summarise the buckets of the store at ``path`` that ended ``keep`` or longer ago.

    Summaries and remaining points are committed together, so both always add up.
    """
    minutes = int(width / timedelta(minutes=1))
    points = stored_points(spark, path).withColumn("bucket", bucket_start(F.col("time"), minutes))
    old = F.col("bucket") <= ts(as_of - keep - width)
    touched = points.where(old).select("item", "date").distinct().checkpoint()
    if touched.isEmpty():
        return
    summaries = points.where(old).groupBy(*SERIES_KEY, "bucket").agg(
        F.count("*").alias("points"), F.min("item_value").alias("min_value"),
        F.max("item_value").alias("max_value"), F.sum("item_value").alias("total"),
        F.max("time").alias("last_time"), F.max_by("item_value", "time").alias("last_value"))
    rest = points.where(~old).join(touched, ["item", "date"], "left_semi").drop("bucket", "number")
    replace_partitions(spark, path, rest, touched, summaries=summaries.write)


def summaries(spark: SparkSession, path: str) -> DataFrame:
    """One summary per series and bucket.

    Points that arrived after their bucket was summarised have a summary of their own, which is
    added here.
    """
    return committed(spark, path, "summaries", SUMMARIES).groupBy(*SERIES_KEY, "bucket").agg(
        F.sum("points").alias("points"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum("total") / F.sum("points")).alias("avg_value"),
        F.max_by("last_value", "last_time").alias("last_value"))
