"""Keyed merges into Parquet tables: last-write-wins points and current values.

A merge rewrites only the partitions a batch touches: read those partitions,
union the batch, keep the winner per key, and write them as a new version that
readers see once it is complete.  Re-applying a batch, or applying batches in
any order, gives the same table because the winner is a maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import is_finite
from fleetlens.operators.keyed import merge_parts, read_parts
from fleetlens.operators.points import (POINT_COLUMNS, POINT_KEY, SERIES_KEY, dedupe_points,
                                        finite_points)
from fleetlens.operators.store import replace_partitions, stored_points, with_date

CURRENT_VALUES = (
    "host STRING, item STRING, item_tag STRING, time TIMESTAMP, item_value DOUBLE, "
    "seq BIGINT, points BIGINT"
)


def _touched(batch: DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(r) for r in batch.select(*columns).distinct().collect()]


def _in_partitions(spark: SparkSession, table: DataFrame, touched: list[tuple]) -> DataFrame:
    """Rows of ``table`` in the touched (item, date) partitions.

    The item and date lists prune the scan to a superset of folders; a
    semi-join with the touched pairs keeps exactly the touched ones.
    """
    items = sorted({t[0] for t in touched})
    dates = sorted({t[1] for t in touched})
    keys = spark.createDataFrame(touched, "item STRING, date DATE")
    pruned = table.where(F.col("item").isin(items) & F.col("date").isin(dates))
    return pruned.join(keys, ["item", "date"], "left_semi")


def merge_points(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge points into the store at ``path`` keeping the highest seq per series point.

    Repeated writes within the batch collapse in the same grouping that compares it with the store.
    """
    incoming = with_date(finite_points(batch).select(*POINT_COLUMNS)).checkpoint()
    touched = _touched(incoming, ["item", "date"])
    if not touched:
        return
    old = _in_partitions(spark, stored_points(spark, path), touched)
    merged = dedupe_points(old.select(*POINT_COLUMNS).unionByName(incoming.select(*POINT_COLUMNS)))
    replace_partitions(spark, path, merged, incoming)


def batch_current_values(batch: DataFrame) -> DataFrame:
    """Per series: the latest point (ties: highest seq) and the finite rows seen."""
    per_point = batch.where(is_finite(F.col("item_value"))).groupBy(*POINT_KEY).agg(
        F.max("seq").alias("seq"), F.max_by("item_value", "seq").alias("item_value"),
        F.count(F.lit(1)).alias("n"))
    return per_point.groupBy(*SERIES_KEY).agg(
        F.max("time").alias("time"), F.max_by("item_value", "time").alias("item_value"),
        F.max_by("seq", "time").alias("seq"), F.sum("n").alias("points"),
    ).select("host", "item", "item_tag", "time", "item_value", "seq", "points")


def one_per_series(values: DataFrame) -> DataFrame:
    """The latest of several current values of a series; their counts of points add up."""
    winner = F.max(F.struct("time", "seq", "item_value"))
    return values.groupBy(*SERIES_KEY).agg(
        winner.alias("w"), F.sum("points").alias("points"),
    ).select("host", "item", "item_tag", F.col("w.time").alias("time"),
             F.col("w.item_value").alias("item_value"), F.col("w.seq").alias("seq"), "points")


def merge_current_values(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Merge points into the current values at ``path``; an older point never replaces a newer."""
    merge_parts(spark, path, batch_current_values(batch), SERIES_KEY, CURRENT_VALUES,
                one_per_series)


def read_current_values(spark: SparkSession, path: str) -> DataFrame:
    """The current value of each series."""
    return read_parts(spark, path, CURRENT_VALUES)
