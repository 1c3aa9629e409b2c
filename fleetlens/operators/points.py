"""Cleaning and last-write-wins on stored metric points.

A *series* is (host, item, item_tag); a *series point* adds the time.  The store
keeps one value per series point: a later write (higher ``seq``) overwrites an
earlier one.  Hosts and tags compare exactly and a null tag equals a null tag,
which is what ``groupBy`` does.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import is_finite, ts

POINT_KEY = ["host", "item", "item_tag", "time"]
SERIES_KEY = ["host", "item", "item_tag"]
POINT_COLUMNS = ["seq", "host", "time", "item", "item_value", "item_tag"]


def finite_points(points: DataFrame) -> DataFrame:
    """Drop rows whose value is NaN, infinite or missing."""
    return points.where(is_finite(F.col("item_value")))


def dedupe_points(points: DataFrame) -> DataFrame:
    """Keep the highest-``seq`` row of every series point, finite values only.

    ``max_by`` over fixed-width columns keeps the aggregation hash-based with a
    map-side partial step, so repeated writes collapse before the shuffle.
    Running it on its own output returns the same rows.
    """
    return (
        finite_points(points)
        .groupBy(*POINT_KEY)
        .agg(F.max("seq").alias("seq"), F.max_by("item_value", "seq").alias("item_value"))
        .select(*POINT_COLUMNS)
    )


def latest_series_values(points: DataFrame, as_of: datetime) -> DataFrame:
    """Per series, the point with the latest time at or before ``as_of`` (ties: highest seq).

    After last-write-wins every series point has one row, so the latest time is
    unique per series and ``max_by`` on time needs no tie-break.
    """
    deduped = dedupe_points(points.where(F.col("time") <= ts(as_of)))
    return (
        deduped.groupBy(*SERIES_KEY)
        .agg(
            F.max("time").alias("time"),
            F.max_by("item_value", "time").alias("item_value"),
            F.max_by("seq", "time").alias("seq"),
        )
        .select("host", "item", "item_tag", "time", "item_value", "seq")
    )


def overwrite_conflicts(points: DataFrame) -> DataFrame:
    """Series points written more than once, with the winning (highest-seq) write."""
    return (
        finite_points(points)
        .groupBy(*POINT_KEY)
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.count_distinct("item_value").alias("distinct_values"),
            F.max("seq").alias("winning_seq"),
            F.max_by("item_value", "seq").alias("winning_value"),
        )
        .where(F.col("writes") > 1)
        .select(
            "host", "item", "item_tag", "time", "writes", "distinct_values", "winning_seq",
            "winning_value", (F.col("distinct_values") > 1).alias("differs"),
        )
    )


def tagged_usage(points: DataFrame, items: list[str]) -> DataFrame:
    """Last-write-wins points of the given items that carry a mount tag."""
    return dedupe_points(
        points.where(F.col("item").isin(items) & F.col("item_tag").isNotNull())
    )
