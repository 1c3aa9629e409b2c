"""From raw topic records to typed metric points, and audits of the topic.

Each topic record is identified by (topic_partition, topic_offset); redelivered
records are whole-row copies.  Because copies are identical, the jobs filter and
project first and remove copies last with a ``distinct`` over the (narrow)
output: a hash aggregation with map-side combine, shuffling only kept rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import minute_of
from fleetlens.functions.wire import parse_event_time, parse_number, second_field, split_wire

LATE_LOOKBACK_SECONDS = {"disk_status": 20 * 60}
DEFAULT_LOOKBACK_SECONDS = 10 * 60


def parse_records(lines: DataFrame) -> DataFrame:
    """Wire fields of every record, with the parsed value and event time.

    The split is bound once through a one-element ``inline``: filters on the
    fields cannot be rewritten below a generator, so the CSV parse is not
    repeated for every field a later predicate references.
    """
    bound = lines.select(
        "topic_partition", "topic_offset", "ingest_time", "value",
        F.inline(F.array(split_wire(F.col("value")))),
    )
    return bound.select(
        "topic_partition", "topic_offset", "ingest_time", "value", "module", "host", "item",
        "item_tag",
        parse_number(F.col("item_value")).alias("item_value"),
        parse_event_time(F.col("event_time")).alias("event_time"),
    )


def valid_records(lines: DataFrame, module: str) -> DataFrame:
    """Records of ``module`` with a host, an item and a finite value (copies kept).

    The substring test is a cheap pre-filter: a record whose first field equals
    the module contains its text, so nothing valid is lost before parsing.
    """
    parsed = parse_records(lines.where(F.col("value").contains(module)))
    return parsed.where(
        (F.col("module") == module)
        & F.col("host").isNotNull()
        & F.col("item").isNotNull()
        & F.col("item_value").isNotNull()
    )


def ingest_metric_lines(lines: DataFrame, module: str) -> DataFrame:
    """Typed points, one per distinct record; time falls back to arrival time."""
    return valid_records(lines, module).select(
        "topic_partition",
        F.col("topic_offset").alias("seq"),
        "host",
        F.coalesce("event_time", "ingest_time").alias("time"),
        "item", "item_value", "item_tag",
    ).distinct()


def ingest_rejects(lines: DataFrame, module: str) -> DataFrame:
    """Records ingest would drop, with the first reason that applies."""
    parsed = parse_records(lines)
    reason = (
        F.when(F.coalesce(F.col("module") != module, F.lit(True)), F.lit("other_module"))
        .when(F.col("host").isNull() | F.col("item").isNull(), F.lit("missing_field"))
        .when(F.col("item_value").isNull(), F.lit("bad_value"))
    )
    return (
        parsed.select("topic_partition", "topic_offset", "value", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def timed_records(lines: DataFrame, module: str) -> DataFrame:
    """Distinct valid records whose event time parses, with their delivery lag."""
    return (
        valid_records(lines, module)
        .where(F.col("event_time").isNotNull())
        .select(
            "topic_partition", "topic_offset", "host", "item", "event_time", "ingest_time",
            ((F.unix_micros("ingest_time") - F.unix_micros("event_time")) / 1e6).alias("lag"),
        )
        .distinct()
    )


def ingest_lag_stats(lines: DataFrame, module: str, late_seconds: float = 600) -> DataFrame:
    return (
        timed_records(lines, module)
        .groupBy("topic_partition", minute_of(F.col("ingest_time")).alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("lag") > late_seconds).alias("late_records"),
            F.max("lag").alias("max_lag_seconds"),
            F.avg("lag").alias("avg_lag_seconds"),
        )
    )


def late_points(lines: DataFrame, module: str) -> DataFrame:
    """Records that arrived after every evaluation that could have seen them."""
    lookback = F.lit(DEFAULT_LOOKBACK_SECONDS)
    for item, seconds in LATE_LOOKBACK_SECONDS.items():
        lookback = F.when(F.col("item") == item, F.lit(seconds)).otherwise(lookback)
    return timed_records(lines, module).where(F.col("lag") > lookback).select(
        "topic_partition", "topic_offset", "host", "item",
        F.col("event_time").alias("time"), "ingest_time", F.col("lag").alias("lag_seconds"),
    )


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Records present in more than one row.  Copies share their text, so the
    text is a grouping key and the aggregation stays hash-based."""
    return (
        lines.groupBy("topic_partition", "topic_offset", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("topic_partition", "topic_offset", "copies", "value")
    )


def host_record_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy(second_field(F.col("value")).alias("host")).agg(
        F.count(F.lit(1)).alias("records")
    )


def heavy_hitter_hosts(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Hosts with at least ``min_share`` of all topic rows.

    One scan with map-side partial counts: each task ships one counter per host
    it saw, so even a host with a third of the rows costs a single shuffle row
    per task.  Counts are exact, which is within any error bound.
    """
    counts = host_record_counts(lines)
    total = counts.agg(F.sum("records").alias("n"))
    share = F.col("records") / total.scalar()
    return counts.select("host", "records", share.alias("share")).where(
        F.col("share") >= min_share
    )


def partition_skew(lines: DataFrame) -> DataFrame:
    """Rows per topic partition, its distinct hosts and the share of its busiest host.

    Counting per (partition, host) first leaves a small table, so picking the
    busiest host (ties to the smallest name) as the minimum of
    ``(-records, host)`` runs over a few rows per host.
    """
    per_host = lines.groupBy(
        "topic_partition", second_field(F.col("value")).alias("host")
    ).agg(F.count(F.lit(1)).alias("records"))
    busiest = F.min(F.struct((-F.col("records")).alias("neg_records"), F.col("host")))
    return per_host.groupBy("topic_partition").agg(
        F.sum("records").alias("records"),
        F.count_if(F.col("host") != "").alias("distinct_hosts"),
        busiest.alias("top"),
    ).select(
        "topic_partition", "records", "distinct_hosts",
        F.col("top.host").alias("top_host"),
        (-F.col("top.neg_records") / F.col("records")).alias("top_share"),
    )
