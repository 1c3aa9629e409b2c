"""Whole runs from raw input to a report: topic, site and owner reports, and rule thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import alerts, checks, cycle, history, impact, store
from fleetlens.operators.ingest import ingest_metric_lines
from fleetlens.operators.points import POINT_KEY, SERIES_KEY
from fleetlens.plans.agent import FLEET_METRICS_SQL, KEPT_MOUNTS_SQL
from fleetlens.plans.checks import DEDUPED_POINTS_SQL, HEALTH_SUMMARY_SQL, INVENTORY_SQL
from fleetlens.plans.common import (AS_OF, MODULE, STEP, inventory, output_path, rules_in_force,
                                    table)
from fleetlens.plans.findings import NEW_FINDINGS_SQL, replay_frame
from fleetlens.plans.ingest import INGEST_METRIC_LINES_SQL
from fleetlens.schemas import FINDINGS
from fleetlens.sources.inventory import host_owners
from fleetlens.sources.rules import DEFAULT_RULES, switched_on
from fleetlens.sources.topic import kafka_records

#: Session settings that name a live topic; without them records come from ``metric_lines``.
TOPIC_SERVERS, TOPIC_NAME = "spark.fleetlens.topic.servers", "spark.fleetlens.topic.name"


def topic_records(spark: SparkSession, base: str) -> DataFrame:
    """Records of the live topic if the session names one, else the table ``metric_lines``."""
    servers = spark.conf.get(TOPIC_SERVERS, None)
    if servers:
        return kafka_records(spark, servers, spark.conf.get(TOPIC_NAME))
    return table(spark, base, "metric_lines")


def single_writes(points: DataFrame, order: str) -> DataFrame:
    """One point of those equal in series, time and seq: the one with the largest ``order``."""
    return points.groupBy(*POINT_KEY, "seq").agg(
        F.max_by("item_value", order).alias("item_value"))


def topic_health_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Store the topic's points by item, check them, and write the findings in report order."""
    path = output_path(spark, "topic_report", base)
    points = ingest_metric_lines(topic_records(spark, base), MODULE)
    store.write_points(single_writes(points, "topic_partition"), f"{path}/points")
    findings = checks.health_summary(store.read_points(spark, f"{path}/points"),
                                     inventory(spark, base), rules_in_force(spark, base), AS_OF)
    checks.numbered_report(findings, DEFAULT_RULES).sort("position").write.mode(
        "overwrite").parquet(f"{path}/report")
    return spark.read.schema(f"position BIGINT, {FINDINGS}").parquet(f"{path}/report")


def site_health_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Findings per data centre and check from raw observations, with each host's exclusions."""
    settings = table(spark, base, "agent_settings")
    points = cycle.fleet_metrics(
        *(table(spark, base, name) for name in ("mount_snapshots", "process_snapshots",
                                                "collection_runs", "log_lines", "log_offsets")),
        excluded_paths=settings)
    findings = checks.health_summary(single_writes(points, "item_value"), inventory(spark, base),
                                     rules_in_force(spark, base), AS_OF)
    return findings.join(settings.select("host", "data_centre"), "host", "left").groupBy(
        "data_centre", "subject").agg(F.count("*").alias("findings"),
                                      F.count_distinct("host").alias("hosts"))


def owner_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    """Notify owners of findings that the evaluation before didn't have; once per evaluation."""
    path = output_path(spark, "notifications", base)
    new = history.new_findings(replay_frame(spark, base, AS_OF - STEP, AS_OF), AS_OF, AS_OF - STEP)
    owners = host_owners(table(spark, base, "inventory_lines"))
    alerts.notify(spark, path, alerts.owner_alerts(new, owners), AS_OF)
    return alerts.notifications(spark, path).where(F.col("as_of") == F.lit(AS_OF)).drop("as_of")


def threshold_impact_job(spark: SparkSession, base: str) -> DataFrame:
    """Hosts and series that each rule would flag at every possible threshold."""
    return impact.threshold_impact(table(spark, base, "metric_points"),
                                   switched_on(table(spark, base, "check_rules")))


# Reference SQL (DuckDB).  A common table expression takes the place of the stored points.
TOPIC_HEALTH_REPORT_SQL = f"""
WITH metric_points AS (
  SELECT seq * 100000 + topic_partition AS seq, host, time, item, item_value, item_tag
  FROM ({INGEST_METRIC_LINES_SQL}) i
)
SELECT row_number() OVER (ORDER BY coalesce(list_position(
         ['check_server', 'disk', 'fs_usage', 'inode_usage', 'ce_cnt', 'zombie_cnt'], subject), 7),
         subject, host NULLS FIRST, item_value NULLS FIRST, item_tag NULLS FIRST,
         time NULLS FIRST) AS position, f.*
FROM ({HEALTH_SUMMARY_SQL}) f
"""

SITE_KEPT_MOUNTS_SQL = """
SELECT s.* FROM mount_snapshots s LEFT JOIN agent_settings a ON s.host = a.host
WHERE s.fs_type NOT IN ('fuse.gvfs-fuse-daemon', 'fuse.glusterfs')
  AND len(list_filter(coalesce(a.excluded_paths, ['/dev', '/run', '/sys', '/boot']),
                      lambda p: p IS NOT NULL AND contains(s.mount, p))) = 0
"""

SITE_HEALTH_REPORT_SQL = f"""
WITH metric_points AS (
  SELECT host, time, item, max(item_value) AS item_value, item_tag, seq
  FROM ({FLEET_METRICS_SQL.replace(KEPT_MOUNTS_SQL, SITE_KEPT_MOUNTS_SQL)}) m GROUP BY ALL
)
SELECT a.data_centre, f.subject, count(*) AS findings, count(DISTINCT f.host) AS hosts
FROM ({HEALTH_SUMMARY_SQL}) f LEFT JOIN agent_settings a ON f.host = a.host
GROUP BY a.data_centre, f.subject
"""

# The inventory parse with the field under 'owner' beside the host name.
OWNERS_SQL = INVENTORY_SQL.replace(
    "list_position(fields, 'hostname') AS pos",
    "list_position(fields, 'hostname') AS pos, list_position(fields, 'owner') AS owner_pos"
).replace("p.fields[h.pos] AS hostname", "p.fields[h.pos] AS hostname, "
          "trim(p.fields[nullif(h.owner_pos, 0)], ' \t\r\n') AS owner")

OWNER_ALERTS_SQL = f"""
SELECT o.owner, f.subject, count(*) AS findings, count(DISTINCT f.host) AS hosts,
       max(f.item_value) AS worst_value, max(f.time) AS last_time
FROM ({NEW_FINDINGS_SQL}) f
LEFT JOIN (SELECT DISTINCT hostname, owner FROM ({OWNERS_SQL}) w WHERE owner <> '') o
  ON f.host = o.hostname
GROUP BY o.owner, f.subject
"""

THRESHOLD_IMPACT_SQL = f"""
WITH p AS (
  SELECT r.section, d.host, d.item_tag, d.item_value
  FROM ({DEDUPED_POINTS_SQL}) d
  JOIN check_rules r ON d.item = r.item AND r.use_yn = 'use' AND r.threshold IS NOT NULL
  WHERE NOT r.by_tag OR d.item_tag IS NOT NULL
), highest AS (
  SELECT section, host, item_tag, max(item_value) AS top FROM p GROUP BY ALL
)
SELECT v.section, v.item_value AS threshold, count(DISTINCT h.host) AS hosts, count(*) AS series
FROM (SELECT DISTINCT section, item_value FROM p) v
JOIN highest h ON h.section = v.section AND h.top >= v.item_value
GROUP BY v.section, v.item_value
"""
