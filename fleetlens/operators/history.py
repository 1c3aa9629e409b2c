"""Findings across evaluations: what is new, what recovered, and their history.

A finding's identity is (subject, host, item_value, item_tag) with null equal to
null, which is exactly how ``groupBy`` compares keys; comparing evaluations by
grouping (instead of null-safe joins) takes one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.keyed import merge_parts, read_parts
from fleetlens.operators.versions import committed

IDENTITY = ["subject", "host", "item_value", "item_tag"]
HISTORY = (
    "subject STRING, host STRING, item_value DOUBLE, item_tag STRING, first_seen TIMESTAMP, "
    "last_seen TIMESTAMP, times_seen BIGINT, last_time TIMESTAMP"
)


def _presence(replay: DataFrame, current, previous) -> DataFrame:
    now = F.col("as_of") == F.lit(current).cast("timestamp")
    before = F.col("as_of") == F.lit(previous).cast("timestamp")
    return replay.groupBy(*IDENTITY).agg(
        F.max(now).alias("now"), F.max(before).alias("before"),
        F.max(F.when(now, F.col("time"))).alias("time_now"),
        F.max_by(F.when(now, F.col("value_text")), F.when(now, F.col("time"))).alias("text_now"),
        F.max(F.when(before, F.col("time"))).alias("time_before"),
    )


def new_findings(replay: DataFrame, current, previous) -> DataFrame:
    """Identities present at ``current`` and absent at ``previous``."""
    p = _presence(replay, current, previous)
    return p.where(F.col("now") & ~F.col("before")).select(
        *IDENTITY, F.col("time_now").alias("time"), F.col("text_now").alias("value_text"))


def recovered_findings(replay: DataFrame, current, previous) -> DataFrame:
    """Identities present at ``previous`` and gone at ``current``."""
    p = _presence(replay, current, previous)
    return p.where(F.col("before") & ~F.col("now")).select(
        *IDENTITY, F.col("time_before").alias("time"))


def evaluation_summary(findings: DataFrame) -> DataFrame:
    """One history row per identity of one evaluation (repeats count once)."""
    return findings.groupBy(*IDENTITY).agg(
        F.min("as_of").alias("first_seen"), F.max("as_of").alias("last_seen"),
        F.count_distinct("as_of").alias("times_seen"), F.max("time").alias("last_time"))


def one_per_identity(history: DataFrame) -> DataFrame:
    """Add up history rows of the same identity."""
    return history.groupBy(*IDENTITY).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("times_seen").alias("times_seen"),
        F.max_by("last_time", F.struct("last_seen", "last_time")).alias("last_time"),
    )


def record_findings(spark: SparkSession, path: str, findings: DataFrame) -> None:
    """Upsert the findings of one or more evaluations into the history at ``path``.

    Seen identities keep their first sighting, move their last sighting and
    count one more evaluation; new identities are inserted.  An evaluation that
    the history already holds changes nothing, so a stopped run can be repeated.
    """
    known = committed(spark, path, "evaluations", "as_of TIMESTAMP").select("as_of")
    new = findings.join(known, "as_of", "left_anti")
    merge_parts(spark, path, evaluation_summary(new), ["subject", "host", "item_tag"], HISTORY,
                one_per_identity, evaluations=new.select("as_of").distinct().write)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per identity ever found."""
    return read_parts(spark, path, HISTORY)


def findings_rollup(findings: DataFrame, roles: DataFrame) -> DataFrame:
    """Findings per evaluation time, host role and check, for dashboards.

    ``roles`` holds one ``hostname, role`` row per listed host; hosts missing
    from it count under a null role.  ``findings`` counts finding rows,
    ``hosts`` the distinct hosts among them.  Findings are counted per host
    before the join, so a host with many mounts (or a role holding most of
    the fleet) sends one row per tick and check through the join, not one
    per finding; the final counts aggregate partially before the shuffle.
    """
    per_host = findings.groupBy("as_of", "subject", "host").agg(
        F.count(F.lit(1)).alias("n"))
    joined = per_host.join(roles, per_host["host"] == roles["hostname"], "left")
    return joined.groupBy("as_of", "role", "subject").agg(
        F.sum("n").alias("findings"), F.count("host").alias("hosts"))
