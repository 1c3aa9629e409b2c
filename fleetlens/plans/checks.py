"""Health check jobs: one per rule preset, heartbeats, silent hosts and the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import ts
from fleetlens.operators import checks
from fleetlens.operators.points import dedupe_points
from fleetlens.plans.common import AS_OF, inventory, output_path, rules_in_force, table
from fleetlens.schemas import FINDINGS
from fleetlens.sources.rules import DEFAULT_RULES, enabled_rules

PRESETS = {r.subject: r for r in DEFAULT_RULES}


def dedupe_points_job(spark: SparkSession, base: str) -> DataFrame:
    """Last write wins over the whole point table."""
    return dedupe_points(table(spark, base, "metric_points"))


def heartbeats_job(spark: SparkSession, base: str) -> DataFrame:
    return checks.heartbeats(table(spark, base, "metric_points"), AS_OF)


def silent_hosts_job(spark: SparkSession, base: str) -> DataFrame:
    return checks.silent_hosts(table(spark, base, "metric_points"), inventory(spark, base), AS_OF)


def _preset(spark: SparkSession, base: str, subject: str) -> DataFrame:
    return checks.breaches(table(spark, base, "metric_points"), PRESETS[subject], AS_OF)


def disk_faults_job(spark: SparkSession, base: str) -> DataFrame:
    return _preset(spark, base, "disk")


def fs_usage_breaches_job(spark: SparkSession, base: str) -> DataFrame:
    return _preset(spark, base, "fs_usage")


def inode_usage_breaches_job(spark: SparkSession, base: str) -> DataFrame:
    return _preset(spark, base, "inode_usage")


def memory_error_breaches_job(spark: SparkSession, base: str) -> DataFrame:
    return _preset(spark, base, "ce_cnt")


def zombie_breaches_job(spark: SparkSession, base: str) -> DataFrame:
    return _preset(spark, base, "zombie_cnt")


def enabled_rules_job(spark: SparkSession, base: str) -> DataFrame:
    return enabled_rules(table(spark, base, "check_rules"))


def health_summary_frame(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return checks.health_summary(
        table(spark, base, "metric_points"), inventory(spark, base),
        rules_in_force(spark, base), as_of,
    )


def health_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Evaluate the enabled rules at the default time and store the findings.

    Each input has its own findings table, with one folder per evaluation.
    Evaluating again replaces that folder, also when nothing is found any more.
    """
    evaluation = AS_OF.strftime("%Y%m%dT%H%M%SZ")
    path = f"{output_path(spark, 'findings', base)}/evaluation={evaluation}"
    health_summary_frame(spark, base).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").parquet(path)
    return spark.read.schema(FINDINGS).parquet(path)


# Reference SQL (DuckDB, tables registered as views under their names).
_WINDOW = "time > TIMESTAMPTZ '2024-05-06 10:00:00+00' - INTERVAL {m} MINUTE " \
          "AND time <= TIMESTAMPTZ '2024-05-06 10:00:00+00'"

DEDUPED_POINTS_SQL = """
SELECT max(seq) AS seq, host, time, item, arg_max(item_value, seq) AS item_value, item_tag
FROM metric_points WHERE isfinite(item_value)
GROUP BY host, item, item_tag, time
"""

DEDUPE_POINTS_SQL = f"SELECT seq, host, time, item, item_value, item_tag FROM ({DEDUPED_POINTS_SQL})"


def _breach_sql(subject: str, item: str, threshold: float, minutes: int, by_tag: bool,
                as_percent: bool) -> str:
    tag = "item_tag" if by_tag else "CAST(NULL AS VARCHAR)"
    text = "printf('%.1f%%', item_value * 100)" if as_percent else "CAST(NULL AS VARCHAR)"
    tag_filter = "AND item_tag IS NOT NULL" if by_tag else ""
    return f"""
SELECT '{subject}' AS subject, host, max(time) AS time, item_value, {tag} AS item_tag,
       {text} AS value_text
FROM ({DEDUPED_POINTS_SQL}) d
WHERE item = '{item}' AND {_WINDOW.format(m=minutes)} AND item_value >= {threshold} {tag_filter}
GROUP BY host, item_value, {tag}
"""


DISK_FAULTS_SQL = _breach_sql("disk", "disk_status", 1, 20, True, False)
FS_USAGE_BREACHES_SQL = _breach_sql("fs_usage", "fs_usage", 0.8, 10, True, True)
INODE_USAGE_BREACHES_SQL = _breach_sql("inode_usage", "inode_usage", 0.1, 10, True, True)
MEMORY_ERROR_BREACHES_SQL = _breach_sql("ce_cnt", "memory_ce_cnt", 1, 10, False, False)
ZOMBIE_BREACHES_SQL = _breach_sql("zombie_cnt", "zombie_cnt", 0, 10, False, False)

HEARTBEATS_SQL = f"""
SELECT DISTINCT to_timestamp(floor(epoch(time) / 600) * 600) AS bucket, host
FROM ({DEDUPED_POINTS_SQL}) d
WHERE item = 'disk_status' AND {_WINDOW.format(m=10)}
"""

# The inventory parse: comments cut at '#', blank lines skipped, the first line
# of a file is its header, fields split on commas with double quotes.
INVENTORY_SQL = r"""
WITH lines AS (
  SELECT file, line_no, split_part(text, '#', 1) AS text
  FROM inventory_lines WHERE trim(split_part(text, '#', 1)) <> ''
), parsed AS (
  SELECT file, line_no,
         list_transform(regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields,
         row_number() OVER (PARTITION BY file ORDER BY line_no) AS rn
  FROM lines
), headers AS (
  SELECT file, list_position(fields, 'hostname') AS pos FROM parsed WHERE rn = 1
)
SELECT p.file, p.line_no, p.fields[h.pos] AS hostname
FROM parsed p JOIN headers h USING (file)
WHERE p.rn > 1 AND h.pos IS NOT NULL AND h.pos > 0
  AND p.fields[h.pos] IS NOT NULL AND p.fields[h.pos] <> ''
"""

SILENT_HOSTS_SQL = f"""
WITH inv AS ({INVENTORY_SQL}),
beats AS (
  SELECT host, to_timestamp(floor(epoch(time) / 600) * 600) AS bucket
  FROM ({DEDUPED_POINTS_SQL}) d
  WHERE item = 'disk_status' AND {_WINDOW.format(m=10)}
),
stamp AS (SELECT max(bucket) AS t FROM beats WHERE host IN (SELECT hostname FROM inv))
SELECT 'check_server' AS subject, hostname AS host, (SELECT t FROM stamp) AS time,
       CAST(NULL AS DOUBLE) AS item_value, CAST(NULL AS VARCHAR) AS item_tag,
       CAST(NULL AS VARCHAR) AS value_text
FROM inv WHERE hostname NOT IN (SELECT host FROM beats)
"""

ENABLED_RULES_SQL = """
SELECT section, subject, item, threshold, lookback_minutes, by_tag, as_percent
FROM check_rules
WHERE use_yn = 'use' AND coalesce(length(subject), 0) > 0 AND coalesce(length(item), 0) > 0
  AND coalesce(lookback_minutes, 0) > 0 AND (threshold IS NOT NULL OR subject = 'check_server')
"""

# The summary driven by the rule table: every switched-on threshold rule, and the
# absence check for each switched-on rule without a threshold.
RULE_FINDINGS_SQL = f"""
SELECT r.subject, d.host, max(d.time) AS time, d.item_value,
       CASE WHEN r.by_tag THEN d.item_tag END AS item_tag,
       CASE WHEN r.as_percent THEN printf('%.1f%%', d.item_value * 100) END AS value_text
FROM ({DEDUPED_POINTS_SQL}) d
JOIN check_rules r ON d.item = r.item AND r.use_yn = 'use' AND r.threshold IS NOT NULL
WHERE d.time > TIMESTAMPTZ '2024-05-06 10:00:00+00' - r.lookback_minutes * INTERVAL 1 MINUTE
  AND d.time <= TIMESTAMPTZ '2024-05-06 10:00:00+00'
  AND d.item_value >= r.threshold AND (NOT r.by_tag OR d.item_tag IS NOT NULL)
GROUP BY r.section, r.subject, d.host, d.item_value,
         CASE WHEN r.by_tag THEN d.item_tag END, r.as_percent
"""

ABSENCE_FINDINGS_SQL = f"""
WITH inv AS ({INVENTORY_SQL}),
rules AS (SELECT * FROM check_rules WHERE use_yn = 'use' AND threshold IS NULL),
beats AS (
  SELECT r.section, d.host, to_timestamp(floor(epoch(d.time) / 600) * 600) AS bucket
  FROM ({DEDUPED_POINTS_SQL}) d JOIN rules r ON d.item = r.item
  WHERE d.time > TIMESTAMPTZ '2024-05-06 10:00:00+00' - r.lookback_minutes * INTERVAL 1 MINUTE
    AND d.time <= TIMESTAMPTZ '2024-05-06 10:00:00+00'
)
SELECT r.subject, i.hostname AS host,
       (SELECT max(b.bucket) FROM beats b WHERE b.section = r.section
          AND b.host IN (SELECT hostname FROM inv)) AS time,
       CAST(NULL AS DOUBLE) AS item_value, CAST(NULL AS VARCHAR) AS item_tag,
       CAST(NULL AS VARCHAR) AS value_text
FROM rules r CROSS JOIN inv i
WHERE NOT EXISTS (SELECT 1 FROM beats b WHERE b.section = r.section AND b.host = i.hostname)
"""

HEALTH_SUMMARY_SQL = f"{ABSENCE_FINDINGS_SQL}\nUNION ALL\n{RULE_FINDINGS_SQL}"
