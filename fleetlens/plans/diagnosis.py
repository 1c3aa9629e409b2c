"""Jobs that tell what went wrong: incidents, rack outages, log wording, and misjudged findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import incidents, logs, misjudged
from fleetlens.plans.checks import DEDUPED_POINTS_SQL, INVENTORY_SQL
from fleetlens.plans.common import (AS_OF, MODULE, REPLAY_END, REPLAY_START, STEP, inventory,
                                    rules_in_force, table)
from fleetlens.plans.ingest import VALID_RECORDS_SQL
from fleetlens.plans.reports import topic_records
from fleetlens.sources.inventory import host_racks
from fleetlens.sources.rules import threshold_rules


def host_incidents_job(spark: SparkSession, base: str) -> DataFrame:
    """Everything that went wrong on each host, as incidents with a start and an end."""
    return incidents.host_incidents(
        table(spark, base, "metric_points"), inventory(spark, base),
        threshold_rules(table(spark, base, "check_rules")), AS_OF)


def silence_warnings_job(spark: SparkSession, base: str) -> DataFrame:
    """Which checks flag a host before it falls silent."""
    return incidents.silence_warnings(
        table(spark, base, "metric_points"), inventory(spark, base),
        threshold_rules(table(spark, base, "check_rules")), AS_OF)


def rack_outages_job(spark: SparkSession, base: str) -> DataFrame:
    """Racks whose hosts fell silent together, as after a switch or power fault."""
    return incidents.rack_outages(
        table(spark, base, "metric_points"), host_racks(table(spark, base, "inventory_lines")),
        table(spark, base, "agent_settings"), REPLAY_START, REPLAY_END)


def log_patterns_job(spark: SparkSession, base: str) -> DataFrame:
    """The fleet's log messages by wording, to find faults that no check looks for."""
    return logs.log_patterns(table(spark, base, "log_lines"))


def misjudged_findings_job(spark: SparkSession, base: str) -> DataFrame:
    """Alarms that late records hid or wrongly raised at each evaluation of the replay."""
    return misjudged.misjudged_findings(
        topic_records(spark, base), MODULE, inventory(spark, base), rules_in_force(spark, base),
        REPLAY_START, REPLAY_END, STEP)


# Reference SQL (DuckDB).
_AS_OF = "TIMESTAMPTZ '2024-05-06 10:00:00+00'"
_KNOWN = f"SELECT * FROM ({DEDUPED_POINTS_SQL}) p WHERE time <= {_AS_OF}"
_THRESHOLDS = "SELECT * FROM check_rules WHERE use_yn = 'use' AND threshold IS NOT NULL"

HOST_INCIDENTS_SQL = f"""
WITH d AS ({_KNOWN}), r AS ({_THRESHOLDS}),
inv AS (SELECT DISTINCT hostname FROM ({INVENTORY_SQL}) i),
beats AS (SELECT DISTINCT host, time FROM d WHERE item = 'disk_status'),
spells AS (
  SELECT host, time AS s, coalesce(lead(time) OVER (PARTITION BY host ORDER BY time), {_AS_OF}) AS e
  FROM beats
), events AS (
  SELECT d.host, d.time AS s, d.time AS e, list(r.subject) AS subjects, 1 AS breaches, 0.0 AS quiet
  FROM d JOIN r ON d.item = r.item AND d.item_value > 0 AND d.item_value >= r.threshold
    AND (NOT r.by_tag OR d.item_tag IS NOT NULL)
  GROUP BY d.host, d.time, d.item, d.item_tag
  UNION ALL
  SELECT host, s, e, ['check_server'], 0, epoch_us(e - s) / 6e7
  FROM spells WHERE e - s > INTERVAL 10 MINUTE AND host IN (SELECT hostname FROM inv)
), reached AS (
  SELECT *, row_number() OVER w AS n, max(e) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
  FROM events WINDOW w AS (PARTITION BY host ORDER BY s, e, subjects)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE top IS NULL OR s > top + INTERVAL 10 MINUTE)
              OVER (PARTITION BY host ORDER BY n) AS incident
  FROM reached
)
SELECT host, min(s) AS start_time, max(e) AS end_time,
       list_sort(list_distinct(flatten(list(subjects)))) AS subjects,
       CAST(sum(breaches) AS BIGINT) AS breaches, CAST(sum(quiet) AS DOUBLE) AS silent_minutes
FROM numbered GROUP BY host, incident
"""

SILENCE_WARNINGS_SQL = f"""
WITH d AS ({_KNOWN}), r AS ({_THRESHOLDS}),
inv AS (SELECT DISTINCT hostname FROM ({INVENTORY_SQL}) i),
beats AS (SELECT DISTINCT host, time FROM d WHERE item = 'disk_status'),
b AS (
  SELECT host, time, NOT EXISTS (SELECT 1 FROM beats n WHERE n.host = c.host AND n.time > c.time
                                 AND n.time <= c.time + INTERVAL 10 MINUTE) AS final
  FROM beats c
  WHERE time + INTERVAL 10 MINUTE <= {_AS_OF} AND host IN (SELECT hostname FROM inv)
), flags AS (
  SELECT DISTINCT r.section, b.host, b.time
  FROM b JOIN d ON d.host = b.host AND d.time <= b.time
  JOIN r ON d.item = r.item AND d.item_value >= r.threshold
    AND (NOT r.by_tag OR d.item_tag IS NOT NULL)
    AND d.time > b.time - r.lookback_minutes * INTERVAL 1 MINUTE
), counts AS (
  SELECT r.section, count(b.host) AS heartbeats, count(f.host) AS flagged,
         count(*) FILTER (WHERE b.final) AS last_heartbeats,
         count(f.host) FILTER (WHERE b.final) AS last_flagged
  FROM r LEFT JOIN b ON true
  LEFT JOIN flags f ON f.section = r.section AND f.host = b.host AND f.time = b.time
  GROUP BY r.section
)
SELECT *, last_flagged / nullif(last_heartbeats, 0) / nullif(flagged / nullif(heartbeats, 0), 0) AS lift
FROM counts
"""

# The inventory parse with the field under 'rack' beside the host name.
HOST_RACKS_SQL = INVENTORY_SQL.replace(
    "list_position(fields, 'hostname') AS pos",
    "list_position(fields, 'hostname') AS pos, list_position(fields, 'rack') AS rack_pos"
).replace("p.fields[h.pos] AS hostname", "p.fields[h.pos] AS hostname, "
          "nullif(trim(p.fields[nullif(h.rack_pos, 0)], ' \t\r\n'), '') AS rack")

RACK_OUTAGES_SQL = f"""
WITH m AS (
  SELECT DISTINCT i.hostname AS host, i.rack, a.data_centre
  FROM ({HOST_RACKS_SQL}) i LEFT JOIN agent_settings a ON a.host = i.hostname
), beats AS (
  SELECT DISTINCT host, time FROM metric_points WHERE item = 'disk_status' AND isfinite(item_value)
), moments AS (
  SELECT t, lead(t, 1, {_AS_OF}) OVER (ORDER BY t) AS until FROM (
    SELECT TIMESTAMPTZ '2024-05-06 09:10:00+00' AS t UNION SELECT time FROM beats
    UNION SELECT time + INTERVAL 10 MINUTE FROM beats)
  WHERE t >= TIMESTAMPTZ '2024-05-06 09:10:00+00' AND t < {_AS_OF}
), alive AS (
  SELECT DISTINCT b.host, t FROM moments JOIN beats b ON b.time > t - INTERVAL 10 MINUTE AND b.time <= t
), counts AS (
  SELECT m.data_centre, m.rack, t, until, count(*) AS hosts, count(*) - count(a.host) AS silent
  FROM m CROSS JOIN moments LEFT JOIN alive a USING (host, t) GROUP BY ALL
)
SELECT data_centre, rack, max(hosts) AS hosts, max(silent) AS peak_silent,
       arg_max(t, silent * 1e6 - epoch(t - TIMESTAMPTZ '2024-05-06 09:10:00+00'))
         FILTER (WHERE silent > 0) AS peak_time,
       coalesce(sum(epoch_us(until - t)) FILTER (WHERE silent * 2 >= hosts), 0) / 6e7 AS outage_minutes
FROM counts GROUP BY data_centre, rack
"""

LOG_PATTERNS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT host, file, inode, line_no, time, trim(regexp_replace(regexp_replace(regexp_replace(
    line, '^[A-Za-z]{3} +[0-9]{1,2} +[0-9]{2}:[0-9]{2}:[0-9]{2} +[^ ]+ +', ''),
    '0x[0-9A-Fa-f]+', '#', 'g'), '[0-9]+', '#', 'g'), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')
    AS pattern
  FROM log_lines
), by_host AS (SELECT pattern, host, count(*) AS n FROM lines GROUP BY ALL),
top AS (
  SELECT * FROM by_host QUALIFY row_number() OVER (PARTITION BY pattern ORDER BY n DESC, host) = 1
)
SELECT l.pattern, count(*) AS lines, count(DISTINCT l.host) AS hosts, min(l.time) AS first_time,
       max(l.time) AS last_time, any_value(t.host) AS top_host, any_value(t.n) AS top_lines
FROM lines l JOIN top t ON l.pattern = t.pattern WHERE l.pattern <> '' GROUP BY l.pattern
"""

MISJUDGED_FINDINGS_SQL = f"""
WITH ticks AS (
  SELECT t AS as_of, late FROM generate_series(TIMESTAMPTZ '2024-05-06 09:10:00+00', {_AS_OF},
    INTERVAL 10 MINUTE) s(t), (VALUES (true), (false)) v(late)
), records AS (
  SELECT DISTINCT topic_partition, topic_offset, ingest_time, host, item, item_tag, item_value,
         coalesce(event_time, ingest_time) AS time
  FROM ({VALID_RECORDS_SQL}) v
), d AS (
  SELECT as_of, late, host, item, item_tag, time,
         arg_max(item_value, topic_offset * 100000 + topic_partition) AS item_value
  FROM ticks JOIN records ON time <= as_of AND (late OR ingest_time <= as_of) GROUP BY ALL
), rules AS (SELECT * FROM check_rules WHERE use_yn = 'use'),
seen AS (
  SELECT d.*, r.section, r.subject, r.threshold, r.by_tag
  FROM d JOIN rules r ON d.item = r.item AND d.time > d.as_of - r.lookback_minutes * INTERVAL 1 MINUTE
), findings AS (
  SELECT DISTINCT as_of, late, subject, host, item_value, CASE WHEN by_tag THEN item_tag END AS item_tag
  FROM seen WHERE item_value >= threshold AND (NOT by_tag OR item_tag IS NOT NULL)
  UNION
  SELECT t.as_of, t.late, r.subject, i.hostname, NULL, NULL
  FROM ticks t CROSS JOIN (SELECT * FROM rules WHERE threshold IS NULL) r
  CROSS JOIN (SELECT DISTINCT hostname FROM ({INVENTORY_SQL}) h) i
  LEFT JOIN (SELECT DISTINCT as_of, late, section, host FROM seen) s
    ON s.as_of = t.as_of AND s.late = t.late AND s.section = r.section AND s.host = i.hostname
  WHERE s.host IS NULL
)
SELECT as_of, subject, host, item_value, item_tag,
       CASE WHEN bool_or(late) THEN 'missed' ELSE 'false_alarm' END AS verdict
FROM findings GROUP BY as_of, subject, host, item_value, item_tag HAVING count(*) = 1
"""
