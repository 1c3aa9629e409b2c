"""Jobs over findings across evaluation times: replay, alerts, history, current values."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import ts, utc
from fleetlens.operators import history, replay, upsert
from fleetlens.plans.checks import DEDUPED_POINTS_SQL, INVENTORY_SQL, HEALTH_SUMMARY_SQL, health_summary_frame
from fleetlens.plans.common import (AS_OF, REPLAY_END, REPLAY_START, STEP, inventory,
                                    output_path, rules_in_force, table)
from fleetlens.sources.inventory import host_roles

SUBJECTS = ["check_server", "disk", "fs_usage", "inode_usage", "ce_cnt", "zombie_cnt"]


def replay_frame(spark: SparkSession, base: str, start: datetime, end: datetime,
                 step: timedelta = STEP) -> DataFrame:
    return replay.findings_over_time(
        table(spark, base, "metric_points"), inventory(spark, base),
        rules_in_force(spark, base), start, end, step)


def findings_over_time_job(spark: SparkSession, base: str) -> DataFrame:
    return replay_frame(spark, base, REPLAY_START, REPLAY_END)


def new_findings_job(spark: SparkSession, base: str) -> DataFrame:
    both = replay_frame(spark, base, AS_OF - STEP, AS_OF)
    return history.new_findings(both, AS_OF, AS_OF - STEP)


def recovered_findings_job(spark: SparkSession, base: str) -> DataFrame:
    both = replay_frame(spark, base, AS_OF - STEP, AS_OF)
    return history.recovered_findings(both, AS_OF, AS_OF - STEP)


def findings_by_host_job(spark: SparkSession, base: str) -> DataFrame:
    summary = health_summary_frame(spark, base)
    counts = [F.count_if(F.col("subject") == s).alias(s) for s in SUBJECTS]
    return summary.groupBy("host").agg(*counts, F.count(F.lit(1)).alias("total"))


def findings_history_merge_job(spark: SparkSession, base: str) -> DataFrame:
    """Upsert each evaluation of the replay into a history table, in time order.

    The replay is computed once and checkpointed.  Each merge rewrites only the
    parts of the table that hold its findings.
    """
    path = f"{output_path(spark, 'findings_history', base)}/{uuid.uuid4().hex}"
    evaluations = replay_frame(spark, base, REPLAY_START, REPLAY_END).checkpoint()
    n = replay.tick_count(REPLAY_START, REPLAY_END, STEP)
    for k in range(n):
        at = REPLAY_START + k * STEP
        history.record_findings(spark, path, evaluations.where(F.col("as_of") == ts(at)))
    return history.read_history(spark, path)


def fleet_findings_rollup_job(spark: SparkSession, base: str) -> DataFrame:
    """Findings per evaluation time, host role and check over the replay."""
    return history.findings_rollup(replay_frame(spark, base, REPLAY_START, REPLAY_END),
                                   host_roles(table(spark, base, "inventory_lines")))


# Batches of the current-value merge, newest first, so late old points arrive
# after newer ones and must not win.
UPSERT_BATCHES = [
    (utc("2024-05-06 09:40:00"), None),
    (utc("2024-05-06 09:20:00"), utc("2024-05-06 09:40:00")),
    (None, utc("2024-05-06 09:20:00")),
]


def latest_value_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    """Merge the points batch by batch into the current-value table."""
    path = f"{output_path(spark, 'current_values', base)}/{uuid.uuid4().hex}"
    points = table(spark, base, "metric_points")
    for low, high in UPSERT_BATCHES:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("time") > ts(low))
        if high is not None:
            cond = cond & (F.col("time") <= ts(high))
        upsert.merge_current_values(spark, path, points.where(cond))
    return upsert.read_current_values(spark, path)


# Reference SQL (DuckDB): the rule table evaluated at every tick of a series.
def _replay_sql(start: str, end: str,
                final: str = "SELECT * FROM absent UNION ALL SELECT * FROM thr") -> str:
    return f"""
WITH ticks AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '{start}+00', TIMESTAMPTZ '{end}+00',
                                INTERVAL 10 MINUTE)) AS as_of
),
d AS ({DEDUPED_POINTS_SQL}),
inv AS ({INVENTORY_SQL}),
rules AS (SELECT * FROM check_rules WHERE use_yn = 'use'),
thr AS (
  SELECT t.as_of, r.subject, d.host, max(d.time) AS time, d.item_value,
         CASE WHEN r.by_tag THEN d.item_tag END AS item_tag,
         CASE WHEN r.as_percent THEN printf('%.1f%%', d.item_value * 100) END AS value_text
  FROM ticks t JOIN rules r ON r.threshold IS NOT NULL
  JOIN d ON d.item = r.item AND d.time > t.as_of - r.lookback_minutes * INTERVAL 1 MINUTE
        AND d.time <= t.as_of
  WHERE d.item_value >= r.threshold AND (NOT r.by_tag OR d.item_tag IS NOT NULL)
  GROUP BY t.as_of, r.section, r.subject, d.host, d.item_value,
           CASE WHEN r.by_tag THEN d.item_tag END, r.as_percent
),
beats AS (
  SELECT t.as_of, r.section, d.host, to_timestamp(floor(epoch(d.time) / 600) * 600) AS bucket
  FROM ticks t JOIN rules r ON r.threshold IS NULL
  JOIN d ON d.item = r.item AND d.time > t.as_of - r.lookback_minutes * INTERVAL 1 MINUTE
        AND d.time <= t.as_of
),
stamps AS (
  SELECT as_of, section, max(bucket) AS t FROM beats
  WHERE host IN (SELECT hostname FROM inv) GROUP BY as_of, section
),
absent AS (
  SELECT t.as_of, r.subject, i.hostname AS host, s.t AS time, CAST(NULL AS DOUBLE) AS item_value,
         CAST(NULL AS VARCHAR) AS item_tag, CAST(NULL AS VARCHAR) AS value_text
  FROM ticks t CROSS JOIN (SELECT * FROM rules WHERE threshold IS NULL) r CROSS JOIN inv i
  LEFT JOIN stamps s ON s.as_of = t.as_of AND s.section = r.section
  WHERE NOT EXISTS (SELECT 1 FROM beats b WHERE b.as_of = t.as_of AND b.section = r.section
                    AND b.host = i.hostname)
)
{final}
"""


FINDINGS_OVER_TIME_SQL = _replay_sql("2024-05-06 09:10:00", "2024-05-06 10:00:00")

_TWO_TICKS = _replay_sql("2024-05-06 09:50:00", "2024-05-06 10:00:00")
_SAME_ID = """p.subject IS NOT DISTINCT FROM c.subject AND p.host IS NOT DISTINCT FROM c.host
  AND p.item_value IS NOT DISTINCT FROM c.item_value AND p.item_tag IS NOT DISTINCT FROM c.item_tag"""

NEW_FINDINGS_SQL = f"""
WITH f AS ({_TWO_TICKS}),
cur AS (
  SELECT subject, host, item_value, item_tag, max(time) AS time,
         arg_max(value_text, time) AS value_text
  FROM f WHERE as_of = TIMESTAMPTZ '2024-05-06 10:00:00+00' GROUP BY ALL
)
SELECT c.* FROM cur c WHERE NOT EXISTS (
  SELECT 1 FROM f p WHERE p.as_of = TIMESTAMPTZ '2024-05-06 09:50:00+00' AND {_SAME_ID})
"""

RECOVERED_FINDINGS_SQL = f"""
WITH f AS ({_TWO_TICKS}),
cur AS (
  SELECT subject, host, item_value, item_tag, max(time) AS time
  FROM f WHERE as_of = TIMESTAMPTZ '2024-05-06 09:50:00+00' GROUP BY ALL
)
SELECT c.* FROM cur c WHERE NOT EXISTS (
  SELECT 1 FROM f p WHERE p.as_of = TIMESTAMPTZ '2024-05-06 10:00:00+00' AND {_SAME_ID})
"""

FINDINGS_HISTORY_MERGE_SQL = f"""
WITH f AS ({FINDINGS_OVER_TIME_SQL}),
g AS (
  SELECT subject, host, item_value, item_tag, min(as_of) AS first_seen, max(as_of) AS last_seen,
         count(DISTINCT as_of) AS times_seen
  FROM f GROUP BY ALL
)
SELECT g.*, (SELECT max(x.time) FROM f x WHERE x.as_of = g.last_seen
             AND x.subject IS NOT DISTINCT FROM g.subject AND x.host IS NOT DISTINCT FROM g.host
             AND x.item_value IS NOT DISTINCT FROM g.item_value
             AND x.item_tag IS NOT DISTINCT FROM g.item_tag) AS last_time
FROM g
"""

LATEST_VALUE_UPSERT_SQL = """
WITH p AS (
  SELECT host, item, item_tag, time, max(seq) AS seq, arg_max(item_value, seq) AS item_value,
         count(*) AS n
  FROM metric_points WHERE isfinite(item_value) GROUP BY host, item, item_tag, time
)
SELECT host, item, item_tag, max(time) AS time, arg_max(item_value, time) AS item_value,
       arg_max(seq, time) AS seq, sum(n) AS points
FROM p GROUP BY host, item, item_tag
"""

FINDINGS_BY_HOST_SQL = f"""
SELECT host,
       count(*) FILTER (WHERE subject = 'check_server') AS check_server,
       count(*) FILTER (WHERE subject = 'disk') AS disk,
       count(*) FILTER (WHERE subject = 'fs_usage') AS fs_usage,
       count(*) FILTER (WHERE subject = 'inode_usage') AS inode_usage,
       count(*) FILTER (WHERE subject = 'ce_cnt') AS ce_cnt,
       count(*) FILTER (WHERE subject = 'zombie_cnt') AS zombie_cnt,
       count(*) AS total
FROM ({HEALTH_SUMMARY_SQL}) s GROUP BY host
"""

# Reference SQL (DuckDB): one role per listed host, then counts over the replay.
HOST_ROLES_SQL = r"""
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
  SELECT file, list_position(fields, 'hostname') AS hpos, list_position(fields, 'role') AS rpos
  FROM parsed WHERE rn = 1
), records AS (
  SELECT p.fields[h.hpos] AS hostname,
         CASE WHEN h.rpos > 0 THEN p.fields[h.rpos] END AS role
  FROM parsed p JOIN headers h USING (file)
  WHERE p.rn > 1 AND h.hpos IS NOT NULL AND h.hpos > 0
)
SELECT hostname, min(NULLIF(role, '')) AS role FROM records
WHERE hostname IS NOT NULL AND hostname <> '' GROUP BY hostname
"""

FLEET_FINDINGS_ROLLUP_SQL = f"""
WITH f AS ({FINDINGS_OVER_TIME_SQL}),
r AS ({HOST_ROLES_SQL})
SELECT f.as_of, r.role, f.subject, count(*) AS findings, count(DISTINCT f.host) AS hosts
FROM f LEFT JOIN r ON f.host = r.hostname
GROUP BY f.as_of, r.role, f.subject
"""
