"""Points that reached only the hourly files agents keep, recovered into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.wire import parse_event_time, parse_number, split_wire
from fleetlens.operators.points import POINT_KEY, finite_points


def file_points(file_lines: DataFrame, settings: DataFrame, module: str) -> DataFrame:
    """The last written value of each series point in agents' files.

    Files hold the host's wall clock.  It is read in the ``time_zone`` that ``settings`` names for
    exactly that host, or else in UTC.  Lines without a real time are left out.
    """
    fields = file_lines.where(F.col("text").contains(module)).select(
        "file", "line_no", F.inline(F.array(split_wire(F.col("text")))))
    parsed = fields.select(
        "file", "line_no", "module", "host", "item", "item_tag",
        parse_number(F.col("item_value")).alias("item_value"),
        parse_event_time(F.col("event_time")).alias("local_time"))
    valid = parsed.where((F.col("module") == module) & F.col("host").isNotNull()
                         & F.col("item").isNotNull() & F.col("item_value").isNotNull()
                         & F.col("local_time").isNotNull())
    zone = F.coalesce("time_zone", F.lit("UTC"))
    timed = valid.join(settings.select("host", "time_zone"), "host", "left").withColumn(
        "time", F.to_utc_timestamp("local_time", zone))
    return timed.groupBy(*POINT_KEY).agg(
        F.max(F.struct("file", "line_no", "item_value")).alias("last")).select(
        "host", "time", "item", "last.item_value", "item_tag")


def missing_points(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates for which the store has no finite value; a null tag equals a null tag."""
    known = finite_points(stored).select(*(F.col(c).alias(f"stored_{c}") for c in POINT_KEY))
    same = [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in POINT_KEY]
    return candidates.join(known, same, "left_anti")
