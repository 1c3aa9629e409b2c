"""Inventory and naming audits: who should report, who does, and how names differ."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import is_finite, minutes_between, ts

HEARTBEAT_ITEM = "disk_status"


def last_heartbeats(points: DataFrame, as_of: datetime, item: str = HEARTBEAT_ITEM
                    ) -> DataFrame:
    """Latest finite heartbeat time per host at or before ``as_of``."""
    return points.where(
        (F.col("item") == item) & is_finite(F.col("item_value")) & (F.col("time") <= ts(as_of))
    ).groupBy("host").agg(F.max("time").alias("last_seen"))


def host_last_seen(points: DataFrame, inventory: DataFrame, as_of: datetime) -> DataFrame:
    """Every listed host name with its last heartbeat and minutes of silence."""
    listed = inventory.select(F.col("hostname").alias("host")).distinct()
    seen = listed.join(last_heartbeats(points, as_of), "host", "left")
    return seen.select(
        "host", "last_seen",
        minutes_between(ts(as_of), F.col("last_seen")).alias("silent_minutes"))


def inventory_reconciliation(points: DataFrame, inventory: DataFrame, as_of: datetime
                             ) -> DataFrame:
    """Listed and reporting host names side by side (exact comparison)."""
    listed = inventory.select(F.col("hostname").alias("host"), F.lit(True).alias("listed")
                              ).distinct()
    reporting = last_heartbeats(points, as_of).withColumn("reporting", F.lit(True))
    both = listed.join(reporting, "host", "full")
    status = (F.when(F.col("listed") & F.col("reporting"), F.lit("both"))
              .when(F.col("listed"), F.lit("listed_only")).otherwise(F.lit("reporting_only")))
    return both.select("host", status.alias("status"), "last_seen")


def inventory_duplicates(inventory: DataFrame) -> DataFrame:
    """Host names with more than one inventory record, and the files listing them."""
    return inventory.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_set("file")).alias("files")
    ).where(F.col("records") > 1)


def normal_name(name):
    """Lower case without surrounding white space."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def host_name_variants(points: DataFrame, inventory: DataFrame) -> DataFrame:
    """Normal forms of host names that are spelled more than one way.

    Points are counted per spelling before the union, so the scan of the point
    table collapses to one row per host before anything is shuffled.
    """
    per_point_name = points.groupBy(F.col("host").alias("name")).agg(
        F.count(F.lit(1)).alias("rows"))
    per_listed_name = inventory.groupBy(F.col("hostname").alias("name")).agg(
        F.count(F.lit(1)).alias("rows"))
    names = per_point_name.unionByName(per_listed_name)
    return names.groupBy(normal_name(F.col("name")).alias("normal_name")).agg(
        F.array_sort(F.collect_set("name")).alias("variants"), F.sum("rows").alias("rows")
    ).where(F.size("variants") > 1)


def unknown_items(points: DataFrame, checked_items: list[str]) -> DataFrame:
    """Stored items that no enabled rule checks."""
    rest = points.where(~F.col("item").isin(checked_items)) if checked_items else points
    return rest.groupBy("item").agg(
        F.count(F.lit(1)).alias("points"), F.count_distinct("host").alias("hosts"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))
