"""Health checks: threshold breaches, heartbeats and silent hosts.

Every check reads last-write-wins points of a trailing window
``(as_of - lookback, as_of]``.  Filters on item and time are on the keys of the
last-write-wins grouping, so they run *before* it and reach the Parquet scan;
the value threshold runs after it, so a later overwrite below the threshold
removes an earlier breach of the same series point.

Threshold findings keep the value as a grouping key: a mount at 81% and then 82%
gives two findings, and a later reading under the threshold does not clear one.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import bucket_start, in_window, percent_text, ts
from fleetlens.operators.points import dedupe_points
from fleetlens.operators.ranges import numbered
from fleetlens.sources.rules import Rule

HEARTBEAT_ITEM = "disk_status"
BUCKET_MINUTES = 10
FINDING_COLUMNS = ["subject", "host", "time", "item_value", "item_tag", "value_text"]


def window_points(points: DataFrame, items: list[str], as_of: datetime,
                  lookback: timedelta) -> DataFrame:
    """Last-write-wins points of ``items`` inside ``(as_of - lookback, as_of]``."""
    scoped = points.where(F.col("item").isin(items) & in_window(F.col("time"), as_of, lookback))
    return dedupe_points(scoped)


def empty_findings(spark) -> DataFrame:
    from fleetlens.schemas import FINDINGS

    return spark.createDataFrame([], FINDINGS)


def _rule_matches(rule: Rule, as_of: datetime) -> Column:
    cond = (
        (F.col("item") == rule.item)
        & in_window(F.col("time"), as_of, rule.lookback)
        & (F.col("item_value") >= F.lit(float(rule.threshold)))
    )
    if rule.by_tag:
        cond = cond & F.col("item_tag").isNotNull()
    return cond


def _pick(values: list, index: Column, cast: str) -> Column:
    """Element ``index`` (0-based) of a literal list, as a column."""
    return F.element_at(F.array(*[F.lit(v).cast(cast) for v in values]), index + 1)


def threshold_findings(recent: DataFrame, rules: list[Rule], as_of: datetime) -> DataFrame:
    """Findings of all threshold rules from one shared set of window points.

    Each point is tagged with the rules it breaches (one ``explode`` of a
    filtered literal array, inside whole-stage codegen) and all rules are
    aggregated in a single hash aggregation keyed by rule, host, value and tag.
    """
    rules = [r for r in rules if not r.is_absence]
    if not rules:
        return empty_findings(recent.sparkSession)
    matches = F.array(*[F.when(_rule_matches(r, as_of), F.lit(i)) for i, r in enumerate(rules)])
    tagged = recent.select(
        "host", "time", "item_value", "item_tag",
        F.explode(F.filter(matches, lambda x: x.isNotNull())).alias("rule_id"),
    )
    by_tag = _pick([r.by_tag for r in rules], F.col("rule_id"), "boolean")
    keyed = tagged.select(
        "rule_id", "host", "time", "item_value",
        F.when(by_tag, F.col("item_tag")).alias("item_tag"),
    )
    grouped = keyed.groupBy("rule_id", "host", "item_value", "item_tag").agg(
        F.max("time").alias("time")
    )
    as_percent = _pick([r.as_percent for r in rules], F.col("rule_id"), "boolean")
    return grouped.select(
        _pick([r.subject for r in rules], F.col("rule_id"), "string").alias("subject"),
        "host", "time", "item_value", "item_tag",
        F.when(as_percent, percent_text(F.col("item_value"))).alias("value_text"),
    )


def breaches(points: DataFrame, rule: Rule, as_of: datetime) -> DataFrame:
    """Findings of one threshold rule at ``as_of``."""
    recent = window_points(points, [rule.item], as_of, rule.lookback)
    return threshold_findings(recent, [rule], as_of)


def heartbeats(points: DataFrame, as_of: datetime, lookback: timedelta = timedelta(minutes=10),
               item: str = HEARTBEAT_ITEM) -> DataFrame:
    """Distinct (10-minute bucket, host) pairs with a heartbeat point of any value."""
    recent = window_points(points, [item], as_of, lookback)
    return recent.select(bucket_start(F.col("time"), BUCKET_MINUTES).alias("bucket"), "host").distinct()


def silent_hosts(points: DataFrame, inventory: DataFrame, as_of: datetime,
                 lookback: timedelta = timedelta(minutes=10), item: str = HEARTBEAT_ITEM,
                 subject: str = "check_server") -> DataFrame:
    """Inventory records whose host sent no heartbeat in the trailing window.

    One row per inventory record (a host listed twice gives two rows); names
    compare exactly.  ``time`` is the latest bucket start among heartbeats of
    listed hosts, the same on every row (a scalar subquery, not a join), and
    null when no listed host reports.  Unlisted hosts never appear.
    """
    beats = heartbeats(points, as_of, lookback, item)
    reporting = beats.select("host").distinct()
    listed = inventory.select(F.col("hostname").alias("host")).distinct()
    stamp = beats.join(listed, "host", "left_semi").agg(F.max("bucket").alias("bucket"))
    silent = inventory.join(reporting, inventory["hostname"] == reporting["host"], "left_anti")
    return silent.select(
        F.lit(subject).alias("subject"),
        F.col("hostname").alias("host"),
        stamp.scalar().alias("time"),
        F.lit(None).cast("double").alias("item_value"),
        F.lit(None).cast("string").alias("item_tag"),
        F.lit(None).cast("string").alias("value_text"),
    )


def health_summary(points: DataFrame, inventory: DataFrame, rules: list[Rule],
                   as_of: datetime) -> DataFrame:
    """All findings of the given (enabled) rules at one evaluation time.

    Threshold rules share one scan of the widest lookback and one aggregation;
    each absence rule adds an anti-join against the inventory.
    """
    spark = points.sparkSession
    parts = []
    thresholds = [r for r in rules if not r.is_absence]
    if thresholds:
        widest = max(r.lookback for r in thresholds)
        items = sorted({r.item for r in thresholds})
        parts.append(threshold_findings(window_points(points, items, as_of, widest),
                                        thresholds, as_of))
    for rule in rules:
        if rule.is_absence:
            parts.insert(0, silent_hosts(points, inventory, as_of, rule.lookback, rule.item,
                                         rule.subject))
    if not parts:
        return empty_findings(spark)
    return reduce(lambda a, b: a.unionByName(b), parts).select(*FINDING_COLUMNS)


def report_keys(rules: list[Rule]) -> list[Column]:
    """What a printed report is sorted by: the check in the order of ``rules``, then host, value
    (numerically), mount and time.  Subjects not among ``rules`` come last, by name.
    """
    rank = F.lit(len(rules))
    for i, rule in reversed(list(enumerate(rules))):
        rank = F.when(F.col("subject") == rule.subject, F.lit(i)).otherwise(rank)
    return [rank, *(F.col(c).asc_nulls_first()
                    for c in ("subject", "host", "item_value", "item_tag", "time"))]


def report_order(findings: DataFrame, rules: list[Rule]) -> DataFrame:
    """Findings sorted for a printed report.

    A global sort (sampled range partitioning), so it stays distributed; only
    the final presentation needs it, the findings table itself has no order.
    """
    return findings.orderBy(*report_keys(rules))


def numbered_report(findings: DataFrame, rules: list[Rule]) -> DataFrame:
    """Findings with their ``position`` in a printed report, from 1 on without gaps."""
    return numbered(findings, report_keys(rules), "position").select("position", *FINDING_COLUMNS)
