"""Evaluate the rules at every tick of a series in one pass over the points.

Instead of one health summary per tick, each point is routed to the ticks whose
trailing window holds it: tick ``k`` (time ``start + k * step``) sees a point of
lookback ``L`` when ``t_k - L < time <= t_k``.  The ticks of a point are a short
integer range computed from its time, so the work grows with the points and the
number of windows each point falls in, not with points times ticks.

Silent hosts need the complement of the ticks a host reported in.  Each host's
reporting ticks are gathered into a small set (at most one entry per tick) and
every inventory record expands only the ticks missing from it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import bucket_start, percent_text, ts
from fleetlens.operators.checks import BUCKET_MINUTES, FINDING_COLUMNS, _pick
from fleetlens.operators.points import dedupe_points
from fleetlens.sources.rules import Rule

MICROS = 1_000_000


def tick_count(start: datetime, end: datetime, step: timedelta) -> int:
    if step <= timedelta(0):
        raise ValueError("step must be positive")
    if end < start:
        return 0
    return int((end - start) // step) + 1


def _ceil_div(num: Column, den: int) -> Column:
    return -F.floor(-num / F.lit(float(den)))


def tick_range(time: Column, start: datetime, step: timedelta, lookback: timedelta,
               n: int) -> Column:
    """Array of tick indexes whose window ``(t_k - lookback, t_k]`` holds ``time``."""
    step_us = int(step / timedelta(microseconds=1))
    look_us = int(lookback / timedelta(microseconds=1))
    d = F.unix_micros(time) - F.unix_micros(ts(start))
    lo = F.greatest(_ceil_div(d, step_us), F.lit(0)).cast("int")
    hi = F.least(_ceil_div(d + F.lit(look_us), step_us) - 1, F.lit(n - 1)).cast("int")
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def tick_time(k: Column, start: datetime, step: timedelta) -> Column:
    step_us = int(step / timedelta(microseconds=1))
    return F.timestamp_micros(F.unix_micros(ts(start)) + k.cast("long") * F.lit(step_us))


def replay_points(points: DataFrame, items: list[str], start: datetime, end: datetime,
                  lookback: timedelta) -> DataFrame:
    """Last-write-wins points of ``items`` that any tick in [start, end] can see."""
    scoped = points.where(
        F.col("item").isin(items)
        & (F.col("time") > ts(start - lookback))
        & (F.col("time") <= ts(end))
    )
    return dedupe_points(scoped)


def _hit_of_rule(rule_id: int):
    """Element function for ``transform``: tick index -> (rule_id, tick)."""
    def hit(k: Column) -> Column:
        return F.struct(F.lit(rule_id).alias("rule_id"), k.alias("tick"))
    return hit


def replay_thresholds(recent: DataFrame, rules: list[Rule], start: datetime, step: timedelta,
                      n: int) -> DataFrame:
    """Threshold findings per tick, one aggregation for all rules and ticks."""
    rules = [r for r in rules if not r.is_absence]
    pairs = []
    for i, r in enumerate(rules):
        cond = (F.col("item") == r.item) & (F.col("item_value") >= F.lit(float(r.threshold)))
        if r.by_tag:
            cond = cond & F.col("item_tag").isNotNull()
        ticks = tick_range(F.col("time"), start, step, r.lookback, n)
        pairs.append(F.when(cond, F.transform(ticks, _hit_of_rule(i))))
    routed = recent.select(
        "host", "time", "item_value", "item_tag",
        F.explode(F.flatten(F.filter(F.array(*pairs), lambda a: a.isNotNull()))).alias("hit"),
    )
    by_tag = _pick([r.by_tag for r in rules], F.col("hit.rule_id"), "boolean")
    grouped = routed.select(
        F.col("hit.rule_id").alias("rule_id"), F.col("hit.tick").alias("tick"),
        "host", "time", "item_value", F.when(by_tag, F.col("item_tag")).alias("item_tag"),
    ).groupBy("tick", "rule_id", "host", "item_value", "item_tag").agg(F.max("time").alias("time"))
    as_percent = _pick([r.as_percent for r in rules], F.col("rule_id"), "boolean")
    return grouped.select(
        "tick",
        _pick([r.subject for r in rules], F.col("rule_id"), "string").alias("subject"),
        "host", "time", "item_value", "item_tag",
        F.when(as_percent, percent_text(F.col("item_value"))).alias("value_text"),
    )


def replay_silent(recent: DataFrame, inventory: DataFrame, rule: Rule, start: datetime,
                  step: timedelta, n: int) -> DataFrame:
    """Silent inventory records per tick for one absence rule."""
    beats = recent.where(F.col("item") == rule.item).select(
        "host", bucket_start(F.col("time"), BUCKET_MINUTES).alias("bucket"),
        F.explode(tick_range(F.col("time"), start, step, rule.lookback, n)).alias("tick"),
    )
    # One row per host and tick, combined map-side: a host reporting hundreds
    # of mounts is no hot key in the join and grouping below.
    latest = beats.groupBy("host", "tick").agg(F.max("bucket").alias("bucket"))
    listed = inventory.select(F.col("hostname").alias("host")).distinct()
    # Per tick, the latest bucket among listed reporting hosts: at most n rows.
    stamps = latest.join(listed, "host", "left_semi").groupBy("tick").agg(
        F.max("bucket").alias("time")
    )
    reported = latest.groupBy("host").agg(F.collect_set("tick").alias("ticks"))
    records = inventory.join(reported, inventory["hostname"] == reported["host"], "left")
    every = F.sequence(F.lit(0), F.lit(n - 1))
    missing = F.coalesce(F.array_except(every, F.col("ticks").cast("array<int>")), every)
    silent = records.select(F.col("hostname").alias("host"), F.explode(missing).alias("tick"))
    # The stamp table has one row per tick (bounded by the replay's parameters).
    return silent.join(F.broadcast(stamps), "tick", "left").select(
        "tick", F.lit(rule.subject).alias("subject"), "host", "time",
        F.lit(None).cast("double").alias("item_value"),
        F.lit(None).cast("string").alias("item_tag"),
        F.lit(None).cast("string").alias("value_text"),
    )


def findings_over_time(points: DataFrame, inventory: DataFrame, rules: list[Rule],
                       start: datetime, end: datetime, step: timedelta) -> DataFrame:
    """The health summary at every tick ``start, start + step, ... <= end``, with ``as_of``."""
    n = tick_count(start, end, step)
    spark = points.sparkSession
    if n == 0 or not rules:
        from fleetlens.schemas import TIMED_FINDINGS

        return spark.createDataFrame([], TIMED_FINDINGS)
    widest = max(r.lookback for r in rules)
    items = sorted({r.item for r in rules})
    recent = replay_points(points, items, start, end, widest)
    parts = [replay_silent(recent, inventory, r, start, step, n) for r in rules if r.is_absence]
    if any(not r.is_absence for r in rules):
        parts.append(replay_thresholds(recent, rules, start, step, n))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(tick_time(F.col("tick"), start, step).alias("as_of"), *FINDING_COLUMNS)
