"""Findings that records which arrived late would have changed, at every evaluation of a series."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import minutes_between
from fleetlens.operators.incidents import flagged_by, listed_hosts
from fleetlens.operators.ingest import valid_records
from fleetlens.operators.points import POINT_KEY
from fleetlens.operators.replay import tick_count, tick_range, tick_time
from fleetlens.session import work_dir
from fleetlens.sources.rules import Rule

MISJUDGED = ("as_of TIMESTAMP, subject STRING, host STRING, item_value DOUBLE, item_tag STRING, "
             "verdict STRING")


def in_lookback(rule: Rule) -> Column:
    return minutes_between(F.col("as_of"), F.col("time")) < rule.lookback_minutes


def verdict() -> Column:
    return F.when(F.col("in_full"), F.lit("missed")).otherwise(F.lit("false_alarm"))


def point_states(lines: DataFrame, module: str, rules: list[Rule], start: datetime, end: datetime,
                 step: timedelta) -> DataFrame:
    """Each point that a rule looks at in an evaluation, with two values.

    ``full`` is the value by all records, ``live`` that by the records which had arrived at the
    time of the evaluation (null if there was none).  The highest offset wins, then the highest
    partition.
    """
    widest = max(rule.lookback for rule in rules)
    seen = valid_records(lines, module).where(
        F.col("item").isin(sorted({rule.item for rule in rules}))).withColumn(
        "time", F.coalesce("event_time", "ingest_time"))
    ticks = tick_range(F.col("time"), start, step, widest, tick_count(start, end, step))
    seen = seen.withColumn("tick", F.explode(ticks)).withColumn(
        "as_of", tick_time(F.col("tick"), start, step)).where(reduce(
            lambda a, b: a | b, ((F.col("item") == r.item) & in_lookback(r) for r in rules)))
    order = F.struct("topic_offset", "topic_partition")
    arrived = F.col("ingest_time") <= F.col("as_of")
    return seen.groupBy("as_of", *POINT_KEY).agg(
        F.max_by("item_value", order).alias("full"),
        F.max_by("item_value", F.when(arrived, order)).alias("live"))


def compared_views(states: DataFrame, rules: list[Rule]) -> DataFrame:
    """What the rules see in all records (``in_full``) and in those that had arrived (``in_live``).

    A row is a finding of a threshold or, where ``absence`` is the number of an absence rule, a
    host that has a point for it.
    """
    values = states.select("as_of", *POINT_KEY, F.inline(F.array(*(
        F.struct(F.col(view).alias("item_value"), F.lit(view == "full").alias("by_all"))
        for view in ("full", "live")))))

    def sight(number: int, rule: Rule) -> Column:
        if rule.is_absence:
            met = (F.col("item") == rule.item) & F.col("item_value").isNotNull()
            value, tag, absence = F.lit(None), F.lit(None), F.lit(number)
        else:
            met, value, absence = flagged_by(rule), F.col("item_value"), F.lit(None)
            tag = F.col("item_tag") if rule.by_tag else F.lit(None)
        return F.when(met & in_lookback(rule), F.struct(
            F.lit(rule.subject).alias("subject"), value.cast("double").alias("item_value"),
            tag.cast("string").alias("item_tag"), absence.cast("int").alias("absence")))

    sights = F.array(*(sight(i, rule) for i, rule in enumerate(rules)))
    return values.select("as_of", "host", "by_all", F.inline(F.array_compact(sights))).groupBy(
        "as_of", "subject", "host", "item_value", "item_tag", "absence").agg(
        F.max("by_all").alias("in_full"), F.max(~F.col("by_all")).alias("in_live"))


def misjudged_thresholds(views: DataFrame) -> DataFrame:
    return views.where("absence is null and in_full != in_live").select(
        "as_of", "subject", "host", "item_value", "item_tag", verdict().alias("verdict"))


def misjudged_silences(views: DataFrame, inventory: DataFrame, rules: list[Rule]) -> DataFrame:
    """Hosts without any point in the lookbacks are silent either way, so they need no row."""
    absences = {i: rule for i, rule in enumerate(rules) if rule.is_absence}
    hosts = views.where("absence is not null").groupBy("as_of", "host").agg(
        *(F.max((F.col("absence") == i) & F.col(f"in_{view}")).alias(f"{view}_{i}")
          for i in absences for view in ("full", "live")))

    def silent(view: str, subject: str) -> Column:
        return reduce(lambda a, b: a | b, (~F.col(f"{view}_{i}") for i, rule in absences.items()
                                           if rule.subject == subject))

    subjects = sorted({rule.subject for rule in absences.values()})
    found = hosts.select("as_of", "host", F.inline(F.array(*(F.struct(
        F.lit(s).alias("subject"), silent("full", s).alias("in_full"),
        silent("live", s).alias("in_live")) for s in subjects))))
    return found.where("in_full != in_live").join(
        listed_hosts(inventory), "host", "left_semi").select(
        "as_of", "subject", "host", F.lit(None).cast("double").alias("item_value"),
        F.lit(None).cast("string").alias("item_tag"), verdict().alias("verdict"))


def misjudged_findings(lines: DataFrame, module: str, inventory: DataFrame, rules: list[Rule],
                       start: datetime, end: datetime, step: timedelta) -> DataFrame:
    """Findings that an evaluation missed, or raised wrongly, because records came too late.

    A finding is ``missed`` if only all records together give it, and a ``false_alarm`` if only
    those that had arrived by then do.  All evaluations and rules share one pass over the records;
    what it finds is kept, since thresholds and silences both start from it.
    """
    if not rules or tick_count(start, end, step) == 0:
        return lines.sparkSession.createDataFrame([], MISJUDGED)
    work_dir(lines.sparkSession)  # the checkpoint needs a folder
    states = point_states(lines, module, rules, start, end, step)
    views = compared_views(states, rules).where(
        "absence is not null or in_full != in_live").checkpoint()
    parts = [misjudged_thresholds(views)]
    if any(rule.is_absence for rule in rules):
        parts.append(misjudged_silences(views, inventory, rules))
    return reduce(DataFrame.unionByName, parts)
