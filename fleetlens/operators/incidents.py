"""What happened to a host or a rack: incidents, outages, and the warnings before a silence.

A host that reports hundreds of mounts, or for years, stays cheap: points are first summed up per
host and time, and long histories are cut into pieces of time that are worked on apart.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import (MICROS_PER_MINUTE, bucket_start, is_finite,
                                         minutes_between, ts)
from fleetlens.operators.checks import HEARTBEAT_ITEM
from fleetlens.operators.points import dedupe_points
from fleetlens.sources.rules import ABSENCE_SUBJECT, Rule
from fleetlens.sources.tables import dealt

PIECE_MINUTES = 360


def quiet_spells(beats: DataFrame, minutes: int, until: datetime) -> DataFrame:
    """``host, start_time, end_time``: from a host's beat to its next, or to ``until`` after its
    last, wherever that is longer than ``minutes``.

    Beats in one interval of ``minutes`` have no such spell between them, so only the first and
    last of each interval are compared.
    """
    ends = beats.groupBy("host", bucket_start(F.col("time"), minutes).alias("interval")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"))
    following = F.lead("first").over(Window.partitionBy("host").orderBy("interval"))
    return ends.select("host", F.col("last").alias("start_time"),
                       F.coalesce(following, ts(until)).alias("end_time")).where(
        minutes_between(F.col("end_time"), F.col("start_time")) > minutes)


def flagged_by(rule: Rule) -> Column:
    """Whether a point reaches the rule's threshold, at whatever time."""
    reached = (F.col("item") == rule.item) & (F.col("item_value") >= F.lit(float(rule.threshold)))
    return reached & F.col("item_tag").isNotNull() if rule.by_tag else reached


def known_points(points: DataFrame, rules: list[Rule], as_of: datetime) -> DataFrame:
    """Last writes up to ``as_of`` of heartbeats and of the items that ``rules`` look at."""
    items = sorted({HEARTBEAT_ITEM, *(rule.item for rule in rules)})
    return dedupe_points(points.where(F.col("item").isin(items) & (F.col("time") <= ts(as_of))))


def listed_hosts(inventory: DataFrame) -> DataFrame:
    return inventory.select(F.col("hostname").alias("host")).distinct()


def host_incidents(points: DataFrame, inventory: DataFrame, rules: list[Rule], as_of: datetime,
                   gap_minutes: int = 10) -> DataFrame:
    """Breaches and silences of a host, merged where they overlap or lie at most a gap apart.

    ``rules`` are threshold rules; a value of 0 breaches none.  Only hosts of the inventory can be
    silent.  Breaches in one interval of the gap's length always belong together, so they are
    summed up before the host's events are put in order.
    """
    known = known_points(points, rules, as_of)
    names = F.array(*(F.when(flagged_by(rule), F.lit(rule.subject)) for rule in rules)).cast(
        "array<string>")
    breaches = known.where("item_value > 0").select(
        "host", "time", F.array_compact(names).alias("subjects")).where(F.size("subjects") > 0)
    breaches = breaches.groupBy(
        "host", bucket_start(F.col("time"), gap_minutes).alias("interval")).agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.flatten(F.collect_set("subjects")).alias("subjects"), F.count("*").alias("breaches"),
        F.lit(0.0).alias("silent_minutes")).drop("interval")
    silences = quiet_spells(known.where(F.col("item") == HEARTBEAT_ITEM), gap_minutes, as_of).join(
        listed_hosts(inventory), "host", "left_semi").select(
        "host", "start_time", "end_time", F.array(F.lit(ABSENCE_SUBJECT)).alias("subjects"),
        F.lit(0).cast("long").alias("breaches"),
        minutes_between(F.col("end_time"), F.col("start_time")).alias("silent_minutes"))

    in_order = Window.partitionBy("host").orderBy("start_time")
    reached = F.max("end_time").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(minutes_between(F.col("start_time"), reached) > gap_minutes, F.lit(True))
    return breaches.unionByName(silences).withColumn("first", apart.cast("int")).withColumn(
        # A range, not rows: events that start together get the same number.
        "incident", F.sum("first").over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    ).groupBy("host", "incident").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("subjects")))).alias("subjects"),
        F.sum("breaches").alias("breaches"), F.sum("silent_minutes").alias("silent_minutes"),
    ).drop("incident")


def silence_warnings(points: DataFrame, inventory: DataFrame, rules: list[Rule], as_of: datetime,
                     quiet_minutes: int = 10) -> DataFrame:
    """How much more often each threshold rule flags a host's last heartbeat than any heartbeat.

    A heartbeat is a last one if none follows within ``quiet_minutes``; those too close to
    ``as_of`` to tell don't count.  A rule flags a heartbeat if the host reached the threshold in
    the lookback that ends with it.  ``lift`` is null where nothing can be compared.
    """
    if not rules:
        return points.sparkSession.createDataFrame(
            [], "section STRING, heartbeats BIGINT, flagged BIGINT, last_heartbeats BIGINT, "
                "last_flagged BIGINT, lift DOUBLE")
    rows = points.count()
    moments = known_points(dealt(points, rows, "host", "time"), rules, as_of).groupBy(
        "host", "time").agg(
        F.max(F.col("item") == HEARTBEAT_ITEM).alias("beat"),
        *(F.max(flagged_by(rule)).alias(f"flag_{i}") for i, rule in enumerate(rules)),
    ).join(listed_hosts(inventory), "host", "left_semi").withColumn("at", F.unix_micros("time"))

    # Each moment also goes to the pieces of time whose heartbeats it can bear on.
    quiet = quiet_minutes * MICROS_PER_MINUTE
    longest = max(rule.lookback_minutes for rule in rules) * MICROS_PER_MINUTE
    width = max(PIECE_MINUTES * MICROS_PER_MINUTE, longest)
    piece = lambda at: F.floor(at / F.lit(width))
    pieces = dealt(moments.withColumn("piece", F.explode(F.sequence(
        piece(F.col("at") - quiet), piece(F.col("at") + max(longest, 0))))), rows, "host", "piece")
    in_order = Window.partitionBy("host", "piece").orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    followed = F.count_if("beat").over(in_order.rangeBetween(1, quiet)) > 0
    flags = {f"flag_{i}": F.coalesce(
        F.max(F.when(F.col(f"flag_{i}"), F.col("at"))).over(so_far)
        > F.col("at") - rule.lookback_minutes * MICROS_PER_MINUTE, F.lit(False))
        for i, rule in enumerate(rules)}
    beats = pieces.withColumns({"last": ~followed, **flags}).where(
        F.col("beat") & (F.col("piece") == piece(F.col("at")))
        & (F.col("at") + quiet <= F.unix_micros(ts(as_of))))

    totals = beats.agg(
        F.count("*").alias("heartbeats"), F.count_if("last").alias("last_heartbeats"),
        *(F.count_if(f"flag_{i}").alias(f"flagged_{i}") for i in range(len(rules))),
        *(F.count_if(F.col("last") & F.col(f"flag_{i}")).alias(f"last_flagged_{i}")
          for i in range(len(rules))))
    per_rule = totals.select(F.inline(F.array(*(F.struct(
        F.lit(rule.section).alias("section"), "heartbeats", F.col(f"flagged_{i}").alias("flagged"),
        "last_heartbeats", F.col(f"last_flagged_{i}").alias("last_flagged"))
        for i, rule in enumerate(rules)))))
    return per_rule.withColumn("lift", F.try_divide(
        F.try_divide("last_flagged", "last_heartbeats"), F.try_divide("flagged", "heartbeats")))


def rack_outages(points: DataFrame, racks: DataFrame, settings: DataFrame, start: datetime,
                 end: datetime, quiet_minutes: int = 10) -> DataFrame:
    """The most hosts of each rack that were silent at once, and how long half of them were.

    ``racks`` has the distinct ``host, rack`` of the inventory.  A host is silent from
    ``quiet_minutes`` after a heartbeat until its next.  Silences are cut at every tenth minute,
    so that the hosts without a rack, one large group, are counted by many tasks.
    """
    quiet = timedelta(minutes=quiet_minutes)
    members = racks.join(settings.select("host", "data_centre"), "host", "left")
    # A beat of every host just before the period makes those that report late, or never, silent.
    beats = points.where(
        (F.col("item") == HEARTBEAT_ITEM) & is_finite(F.col("item_value"))
        & (F.col("time") > ts(start - quiet)) & (F.col("time") < ts(end))).select("host", "time")
    before = racks.select("host", ts(start - quiet).alias("time")).distinct()
    width = quiet_minutes * MICROS_PER_MINUTE
    silent = quiet_spells(beats.union(before), quiet_minutes, end).join(members, "host").select(
        "data_centre", "rack", (F.unix_micros("start_time") + width).alias("since"),
        F.unix_micros("end_time").alias("until"))

    cut = F.sequence(F.floor(F.col("since") / F.lit(width)),
                     F.floor((F.col("until") - 1) / F.lit(width)))
    group = ["data_centre", "rack"]
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("change"))
    changes = silent.withColumn("piece", F.explode(cut)).select(*group, "piece", F.inline(F.array(
        change(F.greatest("since", F.col("piece") * width), 1),
        change(F.least("until", (F.col("piece") + 1) * width), -1))))
    in_order = Window.partitionBy(*group, "piece").orderBy("at")
    counts = changes.groupBy(*group, "piece", "at").agg(F.sum("change").alias("change")).select(
        *group, "at", F.sum("change").over(in_order).alias("silent"),
        (F.lead("at").over(in_order) - F.col("at")).alias("lasts")).where("silent > 0")

    sizes = members.groupBy(*group).agg(F.count("*").alias("hosts")).alias("sizes")
    same = [F.col(f"sizes.{c}").eqNullSafe(F.col(f"counts.{c}")) for c in group]
    half = F.when(F.col("silent") * 2 >= F.col("hosts"), F.col("lasts"))
    return sizes.join(counts.alias("counts"), same, "left").groupBy(
        "sizes.data_centre", "sizes.rack", "hosts").agg(
        F.coalesce(F.max("silent"), F.lit(0)).alias("peak_silent"),
        F.timestamp_micros(F.min(F.struct(-F.col("silent"), F.col("at")))["at"]).alias("peak_time"),
        (F.coalesce(F.sum(half), F.lit(0)) / F.lit(float(MICROS_PER_MINUTE))).alias(
            "outage_minutes"))
