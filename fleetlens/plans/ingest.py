"""Topic ingest jobs: parse, quarantine, delivery audits, and the point store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import ingest, store
from fleetlens.operators.points import dedupe_points
from fleetlens.plans.common import MODULE, output_path, table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "metric_lines")


def ingest_metric_lines_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_metric_lines(_lines(spark, base), MODULE)


def ingest_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    """Write rejected records to the quarantine table (by reason) and read it back."""
    path = output_path(spark, "quarantine", base)
    ingest.ingest_rejects(_lines(spark, base), MODULE).write.mode("overwrite").partitionBy(
        "reason").parquet(path)
    return spark.read.schema(
        "topic_partition INT, topic_offset BIGINT, value STRING, reason STRING"
    ).parquet(path).select("topic_partition", "topic_offset", "value", "reason")


def ingest_lag_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_lag_stats(_lines(spark, base), MODULE)


def late_points_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest.late_points(_lines(spark, base), MODULE)


def duplicate_deliveries_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest.duplicate_deliveries(_lines(spark, base))


def heavy_hitter_hosts_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest.heavy_hitter_hosts(_lines(spark, base))


def partition_skew_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest.partition_skew(_lines(spark, base))


def metric_store_job(spark: SparkSession, base: str) -> DataFrame:
    """Store last-write-wins points by item and date, then read the table back."""
    path = output_path(spark, "metric_store", base)
    store.write_points(dedupe_points(table(spark, base, "metric_points")), path)
    return store.read_points(spark, path)


def metric_line_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Export last-write-wins points as wire lines in hourly folders, read back."""
    path = output_path(spark, "metric_line_files", base)
    points = dedupe_points(table(spark, base, "metric_points"))
    store.write_lines(store.wire_lines(points, MODULE), path)
    return store.read_lines(spark, path)


# Reference SQL (DuckDB).  The record parse: fields split on '|' with
# double-quoted fields, empty fields null, strict number and event-time rules.
PARSED_RECORDS_SQL = r"""
WITH raw AS (
  SELECT topic_partition, topic_offset, ingest_time, value,
         list_transform(regexp_extract_all(value, '(?:^|\|)("(?:[^"]|"")*"|[^|]*)', 1),
           lambda f: nullif(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END, '')) AS f
  FROM metric_lines
)
SELECT topic_partition, topic_offset, ingest_time, value,
       f[1] AS module, f[2] AS host, f[4] AS item, f[6] AS item_tag,
       CASE WHEN regexp_full_match(f[5], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
             AND isfinite(TRY_CAST(f[5] AS DOUBLE)) THEN TRY_CAST(f[5] AS DOUBLE) END AS item_value,
       CASE WHEN regexp_full_match(f[3], '\d{14}')
            THEN timezone('UTC', try_strptime(f[3], '%Y%m%d%H%M%S')) END AS event_time
FROM raw
"""

VALID_RECORDS_SQL = f"""
SELECT DISTINCT * FROM ({PARSED_RECORDS_SQL}) p
WHERE module = 'host-health' AND host IS NOT NULL AND item IS NOT NULL AND item_value IS NOT NULL
"""

INGEST_METRIC_LINES_SQL = f"""
SELECT topic_partition, topic_offset AS seq, host, coalesce(event_time, ingest_time) AS time,
       item, item_value, item_tag
FROM ({VALID_RECORDS_SQL}) v
"""

INGEST_REJECTS_SQL = f"""
SELECT DISTINCT topic_partition, topic_offset, value,
  CASE WHEN module IS DISTINCT FROM 'host-health' THEN 'other_module'
       WHEN host IS NULL OR item IS NULL THEN 'missing_field'
       ELSE 'bad_value' END AS reason
FROM ({PARSED_RECORDS_SQL}) p
WHERE NOT (module = 'host-health' AND host IS NOT NULL AND item IS NOT NULL
           AND item_value IS NOT NULL) OR module IS NULL
"""

TIMED_RECORDS_SQL = f"""
SELECT DISTINCT topic_partition, topic_offset, host, item, event_time, ingest_time,
       (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS lag
FROM ({VALID_RECORDS_SQL}) v WHERE event_time IS NOT NULL
"""

INGEST_LAG_STATS_SQL = f"""
SELECT topic_partition, date_trunc('minute', ingest_time) AS minute, count(*) AS records,
       count(*) FILTER (WHERE lag > 600) AS late_records, max(lag) AS max_lag_seconds,
       avg(lag) AS avg_lag_seconds
FROM ({TIMED_RECORDS_SQL}) t GROUP BY ALL
"""

LATE_POINTS_SQL = f"""
SELECT topic_partition, topic_offset, host, item, event_time AS time, ingest_time,
       lag AS lag_seconds
FROM ({TIMED_RECORDS_SQL}) t
WHERE lag > CASE WHEN item = 'disk_status' THEN 1200 ELSE 600 END
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT topic_partition, topic_offset, count(*) AS copies, any_value(value) AS value
FROM metric_lines GROUP BY topic_partition, topic_offset HAVING count(*) > 1
"""

_HOST_FIELD = "coalesce(string_split(value, '|')[2], '')"

HEAVY_HITTER_HOSTS_SQL = f"""
SELECT host, records, records / (SELECT count(*) FROM metric_lines) AS share
FROM (SELECT {_HOST_FIELD} AS host, count(*) AS records FROM metric_lines GROUP BY 1)
WHERE records >= 0.01 * (SELECT count(*) FROM metric_lines)
"""

PARTITION_SKEW_SQL = f"""
WITH per_host AS (
  SELECT topic_partition, {_HOST_FIELD} AS host, count(*) AS records
  FROM metric_lines GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic_partition ORDER BY records DESC, host) AS rn
  FROM per_host
)
SELECT topic_partition, sum(records) AS records, count(*) FILTER (WHERE host <> '') AS distinct_hosts,
       max(host) FILTER (WHERE rn = 1) AS top_host,
       max(records) FILTER (WHERE rn = 1) / sum(records) AS top_share
FROM ranked GROUP BY topic_partition
"""

METRIC_STORE_SQL = """
SELECT max(seq) AS seq, host, time, item, arg_max(item_value, seq) AS item_value, item_tag,
       CAST(timezone('UTC', time) AS DATE) AS date
FROM metric_points WHERE isfinite(item_value)
GROUP BY host, item, item_tag, time
"""

METRIC_LINE_FILES_SQL = """
WITH d AS (
  SELECT host, time, item, arg_max(item_value, seq) AS v, item_tag
  FROM metric_points WHERE isfinite(item_value) GROUP BY host, item, item_tag, time
)
SELECT strftime(timezone('UTC', time), '%Y%m%d_%H') AS hour,
       concat_ws('|', 'host-health', host, strftime(timezone('UTC', time), '%Y%m%d%H%M%S'), item,
         CASE WHEN rtrim(rtrim(printf('%.6f', v), '0'), '.') = '-0' THEN '0'
              ELSE rtrim(rtrim(printf('%.6f', v), '0'), '.') END,
         CASE WHEN item_tag LIKE '%|%' OR item_tag LIKE '%"%'
              THEN '"' || replace(item_tag, '"', '""') || '"' ELSE item_tag END) AS line
FROM d
"""
