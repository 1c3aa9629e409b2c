"""Series analytics and fleet audit jobs over the stored points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.columns import utc
from fleetlens.operators import fleet, points as pts, trends
from fleetlens.plans.checks import INVENTORY_SQL as _INV
from fleetlens.plans.common import AS_OF, inventory, table
from fleetlens.sources.rules import switched_on_items

HOUR_START = utc("2024-05-06 09:00:00")


def _points(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "metric_points")


def latest_series_values_job(spark, base):
    return pts.latest_series_values(_points(spark, base), AS_OF)


def overwrite_conflicts_job(spark, base):
    return pts.overwrite_conflicts(_points(spark, base))


def heartbeat_gaps_job(spark, base):
    return trends.heartbeat_gaps(_points(spark, base))


def breach_episodes_job(spark, base):
    return trends.breach_episodes(_points(spark, base))


def flapping_series_job(spark, base):
    return trends.flapping_series(_points(spark, base))


def minute_coverage_job(spark, base):
    return trends.minute_coverage(_points(spark, base), HOUR_START, 60)


def persistent_zombies_job(spark, base):
    return trends.persistent_zombies(_points(spark, base), AS_OF)


def memory_error_hotspots_job(spark, base):
    return trends.memory_error_hotspots(_points(spark, base))


def items_per_minute_job(spark, base):
    return trends.items_per_minute(_points(spark, base))


def usage_rollup_job(spark, base):
    return trends.usage_rollup(_points(spark, base), AS_OF)


def top_full_mounts_job(spark, base):
    return trends.top_full_mounts(_points(spark, base), AS_OF)


def usage_growth_job(spark, base):
    return trends.usage_growth(_points(spark, base))


def fs_fill_forecast_job(spark, base):
    return trends.fs_fill_forecast(_points(spark, base), AS_OF)


def mount_fill_alerts_job(spark, base):
    return trends.mount_fill_alerts(_points(spark, base), AS_OF)


def usage_anomalies_job(spark, base):
    return trends.usage_anomalies(_points(spark, base))


def approx_usage_percentiles_job(spark, base):
    return trends.approx_usage_percentiles(_points(spark, base))


def approx_reporting_hosts_job(spark, base):
    return trends.approx_reporting_hosts(_points(spark, base))


def load_inventory_job(spark, base):
    return inventory(spark, base)


def host_last_seen_job(spark, base):
    return fleet.host_last_seen(_points(spark, base), inventory(spark, base), AS_OF)


def inventory_reconciliation_job(spark, base):
    return fleet.inventory_reconciliation(_points(spark, base), inventory(spark, base), AS_OF)


def inventory_duplicates_job(spark, base):
    return fleet.inventory_duplicates(inventory(spark, base))


def host_name_variants_job(spark, base):
    return fleet.host_name_variants(_points(spark, base), inventory(spark, base))


def unknown_items_job(spark, base):
    checked = switched_on_items(table(spark, base, "check_rules"))
    return fleet.unknown_items(_points(spark, base), checked)


# Reference SQL (DuckDB).
_DEDUPED = """(SELECT max(seq) AS seq, host, time, item, arg_max(item_value, seq) AS item_value,
   item_tag FROM metric_points WHERE isfinite(item_value) GROUP BY host, item, item_tag, time)"""
_NOW = "TIMESTAMPTZ '2024-05-06 10:00:00+00'"

LATEST_SERIES_VALUES_SQL = f"""
SELECT host, item, item_tag, max(time) AS time, arg_max(item_value, time) AS item_value,
       arg_max(seq, time) AS seq
FROM {_DEDUPED} d WHERE time <= {_NOW} GROUP BY host, item, item_tag
"""

OVERWRITE_CONFLICTS_SQL = """
SELECT host, item, item_tag, time, count(*) AS writes, count(DISTINCT item_value) AS distinct_values,
       max(seq) AS winning_seq, arg_max(item_value, seq) AS winning_value,
       count(DISTINCT item_value) > 1 AS differs
FROM metric_points WHERE isfinite(item_value)
GROUP BY host, item, item_tag, time HAVING count(*) > 1
"""

HEARTBEAT_GAPS_SQL = """
WITH beats AS (
  SELECT DISTINCT host, time FROM metric_points WHERE item = 'disk_status' AND isfinite(item_value)
), paired AS (
  SELECT host, time AS gap_start, lead(time) OVER (PARTITION BY host ORDER BY time) AS gap_end
  FROM beats
)
SELECT host, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes
FROM paired WHERE gap_end IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 > 10
"""

BREACH_EPISODES_SQL = f"""
WITH s AS (
  SELECT host, item_tag, time, item_value, item_value >= 0.8 AS over
  FROM {_DEDUPED} d WHERE item = 'fs_usage' AND item_tag IS NOT NULL
), g AS (
  SELECT *, row_number() OVER (PARTITION BY host, item_tag ORDER BY time)
          - row_number() OVER (PARTITION BY host, item_tag, over ORDER BY time) AS island
  FROM s
)
SELECT host, item_tag, min(time) AS start_time, max(time) AS end_time, count(*) AS points,
       max(item_value) AS max_value
FROM g WHERE over GROUP BY host, item_tag, island
"""

FLAPPING_SERIES_SQL = f"""
WITH s AS (
  SELECT host, item, item_tag, time,
         item_value >= CASE item WHEN 'fs_usage' THEN 0.8 ELSE 0.1 END AS over
  FROM {_DEDUPED} d WHERE item IN ('fs_usage', 'inode_usage') AND item_tag IS NOT NULL
), m AS (
  SELECT *, over <> lag(over) OVER (PARTITION BY host, item, item_tag ORDER BY time) AS crossed
  FROM s
)
SELECT host, item, item_tag, count(*) FILTER (WHERE crossed) AS crossings, count(*) AS points
FROM m GROUP BY host, item, item_tag HAVING count(*) FILTER (WHERE crossed) >= 2
"""

MINUTE_COVERAGE_SQL = """
SELECT host, count(DISTINCT date_trunc('minute', time)) AS minutes_reported,
       count(DISTINCT date_trunc('minute', time)) / 60 AS coverage
FROM metric_points
WHERE item = 'disk_status' AND isfinite(item_value)
  AND time >= TIMESTAMPTZ '2024-05-06 09:00:00+00' AND time < TIMESTAMPTZ '2024-05-06 10:00:00+00'
GROUP BY host
"""

PERSISTENT_ZOMBIES_SQL = f"""
SELECT host, count(*) AS samples, min(item_value) AS min_count, max(item_value) AS max_count
FROM {_DEDUPED} d
WHERE item = 'zombie_cnt' AND time > {_NOW} - INTERVAL 30 MINUTE AND time <= {_NOW}
GROUP BY host HAVING count(*) >= 3 AND min(item_value) > 0
"""

MEMORY_ERROR_HOTSPOTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY errors DESC, host) AS INTEGER) AS rank, host, errors, samples
FROM (SELECT host, sum(item_value) AS errors, count(*) AS samples
      FROM {_DEDUPED} d WHERE item = 'memory_ce_cnt' GROUP BY host HAVING sum(item_value) > 0)
QUALIFY rank <= 20
"""

ITEMS_PER_MINUTE_SQL = """
SELECT item, date_trunc('minute', time) AS minute, count(*) AS points, count(DISTINCT host) AS hosts
FROM metric_points GROUP BY ALL
"""

_CURRENT_USAGE = f"""(
  SELECT host, item_tag, max(time) AS time, arg_max(item_value, time) AS item_value
  FROM {_DEDUPED} d WHERE item = 'fs_usage' AND time <= {_NOW} AND item_tag IS NOT NULL
  GROUP BY host, item_tag)"""

USAGE_ROLLUP_SQL = f"""
WITH u AS (
  SELECT string_split(host, '.')[2] AS dc,
         nullif(regexp_extract(string_split(host, '.')[1], '^([a-z]+)', 1), '') AS role,
         item_value
  FROM {_CURRENT_USAGE} c
)
SELECT CASE grouping(dc, role) WHEN 0 THEN 'dc_role' WHEN 1 THEN 'dc' ELSE 'all' END AS level,
       dc, role, count(*) AS mounts, avg(item_value) AS avg_usage, max(item_value) AS max_usage,
       count(*) FILTER (WHERE item_value >= 0.8) AS over_80
FROM u GROUP BY ROLLUP (dc, role)
"""

TOP_FULL_MOUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY item_value DESC, host, item_tag) AS INTEGER) AS rank,
       host, item_tag, item_value, time
FROM {_CURRENT_USAGE} c QUALIFY rank <= 50
"""

USAGE_GROWTH_SQL = f"""
SELECT host, item_tag, min(time) AS first_time, arg_min(item_value, time) AS first_value,
       max(time) AS last_time, arg_max(item_value, time) AS last_value,
       arg_max(item_value, time) - arg_min(item_value, time) AS change,
       (arg_max(item_value, time) - arg_min(item_value, time))
         / ((epoch_us(max(time)) - epoch_us(min(time))) / 3.6e9) AS per_hour
FROM {_DEDUPED} d WHERE item = 'fs_usage' AND item_tag IS NOT NULL
GROUP BY host, item_tag HAVING count(*) >= 2
"""

FS_FILL_FORECAST_SQL = f"""
WITH f AS (
  SELECT host, item_tag, count(*) AS points,
         regr_slope(item_value, (epoch_us(time) - epoch_us({_NOW})) / 3.6e9) AS b,
         regr_intercept(item_value, (epoch_us(time) - epoch_us({_NOW})) / 3.6e9) AS a
  FROM {_DEDUPED} d WHERE item = 'fs_usage' AND item_tag IS NOT NULL AND time <= {_NOW}
  GROUP BY host, item_tag
)
SELECT host, item_tag, points, b AS slope_per_hour, a AS current_fit,
       CASE WHEN a >= 1 THEN 0.0 WHEN b > 1e-12 THEN (1 - a) / b END AS hours_to_full
FROM f WHERE points >= 10 AND b IS NOT NULL AND NOT isnan(b)
"""

MOUNT_FILL_ALERTS_SQL = f"""
WITH f AS (
  SELECT host, item_tag, count(*) AS points, max(time) AS last_time,
         regr_slope(item_value, (epoch_us(time) - epoch_us({_NOW})) / 3.6e9) AS b,
         regr_intercept(item_value, (epoch_us(time) - epoch_us({_NOW})) / 3.6e9) AS a
  FROM {_DEDUPED} d
  WHERE item = 'fs_usage' AND item_tag IS NOT NULL
    AND time > {_NOW} - INTERVAL 60 MINUTE AND time <= {_NOW}
  GROUP BY host, item_tag
), h AS (
  SELECT host, item_tag, last_time,
         CASE WHEN a >= 1 THEN 0.0 WHEN b > 1e-12 THEN (1 - a) / b END AS hours
  FROM f WHERE points >= 10 AND b IS NOT NULL AND NOT isnan(b)
)
SELECT 'fs_fill' AS subject, host, last_time AS time, hours AS item_value, item_tag,
       CAST(NULL AS VARCHAR) AS value_text
FROM h WHERE hours IS NOT NULL AND hours <= 24
"""

USAGE_ANOMALIES_SQL = f"""
WITH s AS (
  SELECT host, item, item_tag, time, item_value,
         count(*) OVER w AS history, avg(item_value) OVER w AS mean,
         stddev_pop(item_value) OVER w AS sd
  FROM {_DEDUPED} d
  WHERE item IN ('fs_usage', 'inode_usage') AND item_tag IS NOT NULL
  WINDOW w AS (PARTITION BY host, item, item_tag ORDER BY epoch_us(time)
               RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING)
)
SELECT host, item, item_tag, time, item_value, mean, sd AS stddev, (item_value - mean) / sd AS score
FROM s WHERE history >= 5 AND sd > 0 AND abs((item_value - mean) / sd) >= 4
"""

APPROX_USAGE_PERCENTILES_SQL = f"""
SELECT item, date_trunc('minute', time) AS minute, count(*) AS points,
       list_sort(list(item_value))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS p50,
       list_sort(list(item_value))[CAST(ceil(0.9 * count(*)) AS BIGINT)] AS p90,
       list_sort(list(item_value))[CAST(ceil(0.99 * count(*)) AS BIGINT)] AS p99
FROM {_DEDUPED} d WHERE item IN ('fs_usage', 'inode_usage') GROUP BY ALL
"""

# Exact distinct counts; the job's estimate must lie within 5% of them.
EXACT_REPORTING_HOSTS_SQL = """
SELECT date_trunc('minute', time) AS minute, count(DISTINCT host) AS hosts
FROM metric_points GROUP BY ALL
"""

LOAD_INVENTORY_SQL = _INV

_HEARTBEATS_SO_FAR = f"""(
  SELECT host, max(time) AS last_seen FROM metric_points
  WHERE item = 'disk_status' AND isfinite(item_value) AND time <= {_NOW} GROUP BY host)"""

HOST_LAST_SEEN_SQL = f"""
SELECT i.host, h.last_seen, (epoch_us({_NOW}) - epoch_us(h.last_seen)) / 60e6 AS silent_minutes
FROM (SELECT DISTINCT hostname AS host FROM ({_INV})) i LEFT JOIN {_HEARTBEATS_SO_FAR} h
  ON i.host = h.host
"""

INVENTORY_RECONCILIATION_SQL = f"""
SELECT coalesce(i.host, h.host) AS host,
       CASE WHEN i.host IS NOT NULL AND h.host IS NOT NULL THEN 'both'
            WHEN i.host IS NOT NULL THEN 'listed_only' ELSE 'reporting_only' END AS status,
       h.last_seen
FROM (SELECT DISTINCT hostname AS host FROM ({_INV})) i FULL JOIN {_HEARTBEATS_SO_FAR} h
  ON i.host = h.host
"""

INVENTORY_DUPLICATES_SQL = f"""
SELECT hostname, count(*) AS records, list_sort(list(DISTINCT file)) AS files
FROM ({_INV}) GROUP BY hostname HAVING count(*) > 1
"""

HOST_NAME_VARIANTS_SQL = f"""
WITH names AS (
  SELECT host AS name, count(*) AS rows FROM metric_points GROUP BY host
  UNION ALL
  SELECT hostname, count(*) FROM ({_INV}) GROUP BY hostname
)
SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS normal_name,
       list_sort(list(DISTINCT name)) AS variants, sum(rows) AS rows
FROM names GROUP BY 1 HAVING count(DISTINCT name) > 1
"""

UNKNOWN_ITEMS_SQL = """
SELECT item, count(*) AS points, count(DISTINCT host) AS hosts, min(time) AS first_time,
       max(time) AS last_time
FROM metric_points
WHERE item NOT IN (SELECT item FROM check_rules WHERE use_yn = 'use' AND item IS NOT NULL)
GROUP BY item
"""


def disk_fault_risk_model_job(spark, base):
    from fleetlens.operators.models import disk_fault_risk_model

    return disk_fault_risk_model(_points(spark, base), utc("2024-05-06 09:40:00"))


def host_profile_clusters_job(spark, base):
    from fleetlens.operators.models import host_profile_clusters

    return host_profile_clusters(_points(spark, base))
