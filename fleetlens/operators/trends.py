"""Series analytics over last-write-wins points: gaps, episodes, trends, outliers.

Window functions partition by series (host, item, tag).  A series holds one
point per minute, so even the storage head with hundreds of mounts spreads over
hundreds of small window partitions rather than one large one.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import in_window, is_finite, minute_of, minutes_between, ts
from fleetlens.operators.points import SERIES_KEY, dedupe_points, latest_series_values, tagged_usage

MICROS_PER_HOUR = 3_600_000_000
# A fitted slope this small (usage fraction per hour) is rounding noise of a flat
# series; its sign must not decide whether the mount is filling up.
FLAT_SLOPE = 1e-12


def heartbeat_gaps(points: DataFrame, min_gap: timedelta = timedelta(minutes=10),
                   item: str = "disk_status") -> DataFrame:
    """Consecutive heartbeat times of a host further apart than ``min_gap``."""
    beats = points.where((F.col("item") == item) & is_finite(F.col("item_value"))).select(
        "host", "time").distinct()
    w = Window.partitionBy("host").orderBy("time")
    paired = beats.select("host", F.col("time").alias("gap_start"),
                          F.lead("time").over(w).alias("gap_end"))
    gap = minutes_between(F.col("gap_end"), F.col("gap_start"))
    return paired.where(F.col("gap_end").isNotNull()).select(
        "host", "gap_start", "gap_end", gap.alias("gap_minutes")
    ).where(F.col("gap_minutes") > min_gap.total_seconds() / 60)


def breach_episodes(points: DataFrame, threshold: float = 0.8, item: str = "fs_usage"
                    ) -> DataFrame:
    """Maximal runs of consecutive points at or over ``threshold``, per mount.

    Gaps and islands in one window pass: an episode starts where a breaching
    point follows a non-breaching one (or none); a running count of starts
    numbers the episodes.
    """
    series = tagged_usage(points, [item])
    w = Window.partitionBy("host", "item_tag").orderBy("time")
    over = F.col("item_value") >= threshold
    flagged = series.select("host", "item_tag", "time", "item_value", over.alias("over"))
    started = flagged.withColumn(
        "start", F.col("over") & ~F.coalesce(F.lag("over").over(w), F.lit(False)))
    numbered = started.withColumn(
        "episode", F.sum(F.col("start").cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.where("over").groupBy("host", "item_tag", "episode").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("points"), F.max("item_value").alias("max_value"),
    ).drop("episode")


def flapping_series(points: DataFrame, thresholds: dict[str, float] | None = None,
                    min_crossings: int = 2) -> DataFrame:
    """Series whose consecutive points cross their threshold at least ``min_crossings`` times."""
    thresholds = thresholds or {"fs_usage": 0.8, "inode_usage": 0.1}
    series = tagged_usage(points, list(thresholds))
    limit = None
    for item, value in thresholds.items():
        limit = (F.when(F.col("item") == item, F.lit(value)) if limit is None
                 else limit.when(F.col("item") == item, F.lit(value)))
    w = Window.partitionBy(*SERIES_KEY).orderBy("time")
    over = F.col("item_value") >= limit
    marked = series.select(*SERIES_KEY, "time", over.alias("over")).withColumn(
        "crossed", F.col("over") != F.lag("over").over(w))
    return marked.groupBy(*SERIES_KEY).agg(
        F.count_if(F.col("crossed")).alias("crossings"), F.count(F.lit(1)).alias("points")
    ).where(F.col("crossings") >= min_crossings)


def minute_coverage(points: DataFrame, start: datetime, minutes: int = 60,
                    item: str = "disk_status") -> DataFrame:
    """Share of the minutes ``[start, start + minutes)`` with a heartbeat, per host."""
    minute = minute_of(F.col("time"))
    end = start + timedelta(minutes=minutes)
    beats = points.where(
        (F.col("item") == item) & is_finite(F.col("item_value"))
        & (F.col("time") >= ts(start)) & (F.col("time") < ts(end))
    )
    return beats.groupBy("host").agg(F.count_distinct(minute).alias("minutes_reported")).select(
        "host", "minutes_reported", (F.col("minutes_reported") / minutes).alias("coverage"))


def persistent_zombies(points: DataFrame, as_of: datetime,
                       window: timedelta = timedelta(minutes=30), min_samples: int = 3
                       ) -> DataFrame:
    """Hosts whose every zombie sample in the window is positive."""
    recent = dedupe_points(points.where(
        (F.col("item") == "zombie_cnt") & in_window(F.col("time"), as_of, window)))
    return recent.groupBy("host").agg(
        F.count(F.lit(1)).alias("samples"), F.min("item_value").alias("min_count"),
        F.max("item_value").alias("max_count"),
    ).where((F.col("samples") >= min_samples) & (F.col("min_count") > 0))


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with their rank 1..k.

    ``limit`` after ``orderBy`` plans a per-partition top-k and a merge of at
    most k rows per partition; numbering runs on those k rows only.
    """
    first = df.orderBy(*order).limit(k)
    return first.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def memory_error_hotspots(points: DataFrame, k: int = 20) -> DataFrame:
    """Hosts with the most correctable memory errors, summed over all samples."""
    samples = dedupe_points(points.where(F.col("item") == "memory_ce_cnt"))
    per_host = samples.groupBy("host").agg(
        F.sum("item_value").alias("errors"), F.count(F.lit(1)).alias("samples")
    ).where(F.col("errors") > 0)
    return top_k(per_host, [F.col("errors").desc(), F.col("host").asc()], k).select(
        "rank", "host", "errors", "samples")


def items_per_minute(points: DataFrame) -> DataFrame:
    """Rows and distinct hosts per item and minute (all rows, as stored)."""
    return points.groupBy("item", minute_of(F.col("time")).alias("minute")).agg(
        F.count(F.lit(1)).alias("points"), F.count_distinct("host").alias("hosts"))


def current_usage(points: DataFrame, as_of: datetime, item: str = "fs_usage") -> DataFrame:
    latest = latest_series_values(points.where(F.col("item") == item), as_of)
    return latest.where(F.col("item_tag").isNotNull())


def usage_rollup(points: DataFrame, as_of: datetime, full: float = 0.8) -> DataFrame:
    """Current mount usage by data centre and role, with subtotals (a rollup)."""
    labels = F.split(F.col("host"), r"\.")
    dc = F.when(F.size(labels) >= 2, F.get(labels, 1))
    role = F.regexp_extract(F.get(labels, 0), r"^([a-z]+)", 1)
    usage = current_usage(points, as_of).select(
        dc.alias("dc"), F.when(role != "", role).alias("role"), "item_value")
    level = (F.when(F.grouping_id() == 0, F.lit("dc_role"))
             .when(F.grouping_id() == 1, F.lit("dc")).otherwise(F.lit("all")))
    return usage.rollup("dc", "role").agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("mounts"), F.avg("item_value").alias("avg_usage"),
        F.max("item_value").alias("max_usage"),
        F.count_if(F.col("item_value") >= full).alias("over_80"),
    ).select("level", "dc", "role", "mounts", "avg_usage", "max_usage", "over_80")


def top_full_mounts(points: DataFrame, as_of: datetime, k: int = 50) -> DataFrame:
    order = [F.col("item_value").desc(), F.col("host").asc(), F.col("item_tag").asc()]
    return top_k(current_usage(points, as_of), order, k).select(
        "rank", "host", "item_tag", "item_value", "time")


def usage_growth(points: DataFrame, item: str = "fs_usage") -> DataFrame:
    """First and last reading of each mount and the change per hour between them."""
    series = tagged_usage(points, [item])
    spans = series.groupBy("host", "item_tag").agg(
        F.min("time").alias("first_time"), F.min_by("item_value", "time").alias("first_value"),
        F.max("time").alias("last_time"), F.max_by("item_value", "time").alias("last_value"),
        F.count(F.lit(1)).alias("times"),
    ).where(F.col("times") >= 2)
    change = F.col("last_value") - F.col("first_value")
    hours = (F.unix_micros("last_time") - F.unix_micros("first_time")) / MICROS_PER_HOUR
    return spans.select(
        "host", "item_tag", "first_time", "first_value", "last_time", "last_value",
        change.alias("change"), (change / hours).alias("per_hour"))


def fs_fill_forecast(points: DataFrame, as_of: datetime, min_points: int = 10,
                     item: str = "fs_usage") -> DataFrame:
    """Least-squares usage trend per mount and the hours until it reaches 100%.

    ``regr_slope`` and ``regr_intercept`` are built-in, numerically stable
    aggregates; time is in hours relative to ``as_of``, so the intercept is the
    fitted usage now.
    """
    series = tagged_usage(points.where(F.col("time") <= ts(as_of)), [item])
    t = (F.unix_micros("time") - F.unix_micros(ts(as_of))) / MICROS_PER_HOUR
    fits = series.groupBy("host", "item_tag").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(F.col("item_value"), t).alias("slope_per_hour"),
        F.regr_intercept(F.col("item_value"), t).alias("current_fit"),
    ).where((F.col("points") >= min_points) & F.col("slope_per_hour").isNotNull())
    a, b = F.col("current_fit"), F.col("slope_per_hour")
    hours = F.when(a >= 1, F.lit(0.0)).when(b > FLAT_SLOPE, (1 - a) / b)
    return fits.select("host", "item_tag", "points", "slope_per_hour", "current_fit",
                       hours.alias("hours_to_full"))


def mount_fill_alerts(points: DataFrame, as_of: datetime,
                      horizon: timedelta = timedelta(hours=24),
                      lookback: timedelta = timedelta(hours=1), min_points: int = 10,
                      item: str = "fs_usage") -> DataFrame:
    """Findings for mounts whose recent usage trend reaches 100% within ``horizon``.

    The trend is the least-squares fit of the mount's readings in
    ``(as_of - lookback, as_of]``; the bounded window keeps the scan and the
    per-mount state to recent points however long the history is.  Rows have
    the findings columns, so they union with the health summary: subject
    ``fs_fill``, the mount's latest reading time, ``item_value`` the hours
    until full (0 when the fit is already at or over 100%), the mount as tag.
    """
    series = tagged_usage(points.where(in_window(F.col("time"), as_of, lookback)), [item])
    t = (F.unix_micros("time") - F.unix_micros(ts(as_of))) / MICROS_PER_HOUR
    fits = series.groupBy("host", "item_tag").agg(
        F.count(F.lit(1)).alias("points"), F.max("time").alias("time"),
        F.regr_slope(F.col("item_value"), t).alias("b"),
        F.regr_intercept(F.col("item_value"), t).alias("a"),
    ).where((F.col("points") >= min_points) & F.col("b").isNotNull())
    a, b = F.col("a"), F.col("b")
    hours = F.when(a >= 1, F.lit(0.0)).when(b > FLAT_SLOPE, (1 - a) / b)
    alerts = fits.select("host", "time", "item_tag", hours.alias("item_value")).where(
        F.col("item_value") <= horizon / timedelta(hours=1))
    return alerts.select(F.lit("fs_fill").alias("subject"), "host", "time", "item_value",
                         "item_tag", F.lit(None).cast("string").alias("value_text"))


def usage_anomalies(points: DataFrame, window: timedelta = timedelta(minutes=30),
                    min_history: int = 5, z: float = 4.0,
                    items: tuple[str, ...] = ("fs_usage", "inode_usage")) -> DataFrame:
    """Readings far from the series' own preceding ``window`` of history.

    A range frame over microseconds, ``[time - window, time)``, gives each point
    the count, mean and population deviation of its history in one sort.
    """
    series = tagged_usage(points, list(items))
    span = int(window / timedelta(microseconds=1))
    w = (Window.partitionBy(*SERIES_KEY).orderBy(F.unix_micros("time"))
         .rangeBetween(-span, -1))
    scored = series.select(
        *SERIES_KEY, "time", "item_value",
        F.count(F.lit(1)).over(w).alias("history"),
        F.avg("item_value").over(w).alias("mean"),
        F.stddev_pop("item_value").over(w).alias("stddev"),
    ).where((F.col("history") >= min_history) & (F.col("stddev") > 0))
    score = (F.col("item_value") - F.col("mean")) / F.col("stddev")
    return scored.select(*SERIES_KEY, "time", "item_value", "mean", "stddev",
                         score.alias("score")).where(F.abs(F.col("score")) >= z)


def approx_usage_percentiles(points: DataFrame, accuracy: int = 10_000,
                             items: tuple[str, ...] = ("fs_usage", "inode_usage")) -> DataFrame:
    """Approximate p50, p90 and p99 of usage per item and minute.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error
    at most 1/accuracy of the group), merged across tasks; counts are exact.
    """
    usage = dedupe_points(points.where(F.col("item").isin(list(items))))
    q = F.percentile_approx("item_value", [0.5, 0.9, 0.99], accuracy)
    return usage.groupBy("item", minute_of(F.col("time")).alias("minute")).agg(
        F.count(F.lit(1)).alias("points"), q.alias("q"),
    ).select("item", "minute", "points", F.col("q")[0].alias("p50"),
             F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_reporting_hosts(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct host spellings per minute (HyperLogLog++ sketches)."""
    return points.groupBy(minute_of(F.col("time")).alias("minute")).agg(
        F.approx_count_distinct("host", rsd).alias("hosts"))
