"""Running totals and row numbers over a global order, without one task that sees all rows.

Rows are sorted into ranges, one per task.  Each range is summed up within itself and starts from
the totals of the ranges before it, of which there is one row per range and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, order: list[Column], columns: list[str],
                   within: list[str] | None = None) -> DataFrame:
    """``rows`` with each of ``columns`` replaced by its sum up to and including the row.

    Sums start anew for each group of ``within``, whose columns must come first in ``order`` and
    hold no nulls.  The sorted rows are checkpointed, so that ties keep one order.
    """
    within = within or []
    ranges = rows.orderBy(*order).withColumn("_range", F.spark_partition_id()).withColumn(
        "_place", F.monotonically_increasing_id()).checkpoint()
    before = Window.partitionBy(*within).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range", *within).agg(*(F.sum(c).alias(c) for c in columns)).select(
        "_range", *within, *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_before")
                             for c in columns))
    inside = Window.partitionBy("_range", *within).orderBy("_place").rowsBetween(
        Window.unboundedPreceding, 0)
    return ranges.join(starts, ["_range", *within]).withColumns(
        {c: F.sum(c).over(inside) + F.col(f"_{c}_before") for c in columns}).select(rows.columns)


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their number in the given order, from 1 on without gaps."""
    return running_totals(rows.withColumn(name, F.lit(1).cast("long")), order, [name])
