"""Jobs over raw agent observations: derived points, log cursors and audits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import cycle, logs, observations, store
from fleetlens.plans.common import MODULE, output_path, table
from fleetlens.sources.tables import dealt


def _raw(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    names = ["mount_snapshots", "process_snapshots", "collection_runs", "log_lines", "log_offsets"]
    return {n: table(spark, base, n) for n in names}


def mount_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    return observations.mount_metrics(table(spark, base, "mount_snapshots"))


def zombie_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return observations.zombie_counts(table(spark, base, "process_snapshots"))


def new_log_lines_job(spark: SparkSession, base: str) -> DataFrame:
    return logs.new_log_lines(table(spark, base, "log_lines"), table(spark, base, "log_offsets"))


def advance_log_offsets_job(spark: SparkSession, base: str) -> DataFrame:
    """Advance the cursors over all current lines and replace the cursor table."""
    path = output_path(spark, "log_offsets", base)
    advanced = logs.advance_log_offsets(table(spark, base, "log_lines"),
                                        table(spark, base, "log_offsets"))
    advanced.write.mode("overwrite").parquet(path)
    return spark.read.schema("host STRING, file STRING, inode BIGINT, next_line BIGINT").parquet(path)


def memory_error_counts_job(spark: SparkSession, base: str) -> DataFrame:
    fresh = logs.new_log_lines(table(spark, base, "log_lines"), table(spark, base, "log_offsets"))
    return logs.memory_error_counts(table(spark, base, "collection_runs"), fresh)


def fleet_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return cycle.fleet_metrics(raw["mount_snapshots"], raw["process_snapshots"],
                               raw["collection_runs"], raw["log_lines"], raw["log_offsets"])


def collection_cycle_job(spark: SparkSession, base: str) -> DataFrame:
    """One full cycle into a fresh store, starting from the saved cursors of ``base``."""
    state = output_path(spark, "collection_cycle", base) + f"/{uuid.uuid4().hex}"
    raw = _raw(spark, base)
    return cycle.run_cycle(
        spark, raw["mount_snapshots"], raw["process_snapshots"], raw["collection_runs"],
        raw["log_lines"], raw["log_offsets"], state,
    )


def agent_line_export_job(spark: SparkSession, base: str) -> DataFrame:
    """Append this export's wire lines to the hourly folders and return them.

    Each export writes under ``hour=.../run=<id>``, so the hourly folders hold
    every export while the result is exactly this one's lines.  Each task sorts
    its lines by hour before it writes them, so they are dealt to enough tasks.
    """
    path = output_path(spark, "agent_lines", base)
    run = uuid.uuid4().hex
    lines = store.wire_lines(fleet_metrics_job(spark, base), MODULE).withColumn("run", F.lit(run))
    # A mount snapshot gives up to three lines, and a run two.
    most = (3 * table(spark, base, "mount_snapshots").count()
            + 2 * table(spark, base, "collection_runs").count())
    dealt(lines, most, "line").select("hour", "run", F.col("line").alias("value")).write.mode("append").partitionBy(
        "hour", "run").text(path)
    written = spark.read.schema("value STRING, hour STRING, run STRING").text(path)
    return written.where(F.col("run") == run).select("hour", F.col("value").alias("line"))


def excluded_mounts_job(spark: SparkSession, base: str) -> DataFrame:
    return observations.excluded_mounts(table(spark, base, "mount_snapshots"))


def mount_value_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    return observations.mount_value_rejects(table(spark, base, "mount_snapshots"))


def mount_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    return observations.mount_catalog(table(spark, base, "mount_snapshots"))


def faulty_mounts_now_job(spark: SparkSession, base: str) -> DataFrame:
    return observations.faulty_mounts_now(table(spark, base, "mount_snapshots"))


def stale_log_cursors_job(spark: SparkSession, base: str) -> DataFrame:
    return logs.stale_log_cursors(table(spark, base, "log_offsets"), table(spark, base, "log_lines"))


def log_rotations_job(spark: SparkSession, base: str) -> DataFrame:
    return logs.log_rotations(table(spark, base, "log_lines"))


def collection_run_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    return observations.collection_run_gaps(table(spark, base, "collection_runs"))


def duplicate_agent_runs_job(spark: SparkSession, base: str) -> DataFrame:
    return observations.duplicate_agent_runs(table(spark, base, "collection_runs"))


# Reference SQL (DuckDB).
KEPT_MOUNTS_SQL = """
SELECT * FROM mount_snapshots
WHERE NOT (fs_type IN ('fuse.gvfs-fuse-daemon', 'fuse.glusterfs')
           OR contains(mount, '/dev') OR contains(mount, '/run') OR contains(mount, '/sys')
           OR contains(mount, '/boot'))
"""

MOUNT_METRICS_SQL = f"""
WITH kept AS ({KEPT_MOUNTS_SQL})
SELECT host, date_trunc('minute', time) AS time, 'fs_usage' AS item,
       CAST(regexp_extract(use_pct, '^(\\d+)', 1) AS DOUBLE) / 100 AS item_value,
       mount AS item_tag, epoch_us(time) AS seq
FROM kept WHERE regexp_matches(use_pct, '^\\d')
UNION ALL
SELECT host, date_trunc('minute', time), 'inode_usage',
       CAST(regexp_extract(inode_pct, '^(\\d+)', 1) AS DOUBLE) / 100, mount, epoch_us(time)
FROM kept WHERE regexp_matches(inode_pct, '^\\d')
UNION ALL
SELECT host, date_trunc('minute', time), 'disk_status',
       CASE WHEN coalesce(listable, false) AND coalesce(split_part(options, ',', 1) = 'rw', false)
            THEN 0.0 ELSE 1.0 END, mount, epoch_us(time)
FROM kept
"""

ZOMBIE_COUNTS_SQL = """
SELECT host, date_trunc('minute', time) AS time, 'zombie_cnt' AS item,
       CAST(count(*) FILTER (WHERE contains(line, '<defunct>') AND NOT contains(line, 'grep')
                             AND NOT contains(line, 'sendmail')) AS DOUBLE) AS item_value,
       CAST(NULL AS VARCHAR) AS item_tag, epoch_us(time) AS seq
FROM process_snapshots GROUP BY host, time
"""

NEW_LOG_LINES_SQL = """
SELECT DISTINCT l.host, l.time, l.file, l.inode, l.line_no, l.line
FROM log_lines l LEFT JOIN log_offsets o
  ON l.host = o.host AND l.file = o.file AND l.inode = o.inode
WHERE o.next_line IS NULL OR l.line_no >= o.next_line
"""

ADVANCE_LOG_OFFSETS_SQL = """
SELECT host, file, inode, max(n) AS next_line FROM (
  SELECT host, file, inode, next_line AS n FROM log_offsets
  UNION ALL
  SELECT host, file, inode, max(line_no) + 1 FROM log_lines GROUP BY host, file, inode
) GROUP BY host, file, inode
"""

MEMORY_ERROR_COUNTS_SQL = f"""
WITH fresh AS ({NEW_LOG_LINES_SQL}),
hits AS (
  SELECT host, time, count(*) AS n FROM fresh
  WHERE file = '/var/log/messages' AND regexp_matches(line, '(?s)CE memory.+error')
  GROUP BY host, time
)
SELECT r.host, date_trunc('minute', r.time) AS time, 'memory_ce_cnt' AS item,
       CAST(coalesce(h.n, 0) AS DOUBLE) AS item_value, CAST(NULL AS VARCHAR) AS item_tag,
       epoch_us(r.time) AS seq
FROM collection_runs r LEFT JOIN hits h ON r.host = h.host AND r.time = h.time
WHERE r.log_readable
"""

FLEET_METRICS_SQL = f"""
{MOUNT_METRICS_SQL}
UNION ALL
SELECT * FROM ({ZOMBIE_COUNTS_SQL})
UNION ALL
SELECT * FROM ({MEMORY_ERROR_COUNTS_SQL})
"""

COLLECTION_CYCLE_SQL = f"""
SELECT *, CAST(timezone('UTC', time) AS DATE) AS date FROM ({FLEET_METRICS_SQL})
"""

AGENT_LINE_EXPORT_SQL = f"""
SELECT strftime(timezone('UTC', time), '%Y%m%d_%H') AS hour,
       concat_ws('|', 'host-health', host, strftime(timezone('UTC', time), '%Y%m%d%H%M%S'), item,
         rtrim(rtrim(printf('%.6f', item_value), '0'), '.'),
         CASE WHEN item_tag LIKE '%|%' OR item_tag LIKE '%"%'
              THEN '"' || replace(item_tag, '"', '""') || '"' ELSE item_tag END) AS line
FROM ({FLEET_METRICS_SQL})
"""

EXCLUDED_MOUNTS_SQL = """
SELECT host, mount, fs_type,
       CASE WHEN fs_type IN ('fuse.gvfs-fuse-daemon', 'fuse.glusterfs') THEN 'fs_type' ELSE 'path'
       END AS reason, count(*) AS rows
FROM mount_snapshots
WHERE fs_type IN ('fuse.gvfs-fuse-daemon', 'fuse.glusterfs')
   OR contains(mount, '/dev') OR contains(mount, '/run') OR contains(mount, '/sys')
   OR contains(mount, '/boot')
GROUP BY host, mount, fs_type
"""

MOUNT_VALUE_REJECTS_SQL = f"""
WITH kept AS ({KEPT_MOUNTS_SQL})
SELECT host, time, mount, 'use_pct' AS field, use_pct AS raw FROM kept
WHERE use_pct IS NULL OR NOT regexp_matches(use_pct, '^\\d')
UNION ALL
SELECT host, time, mount, 'inode_pct', inode_pct FROM kept
WHERE inode_pct IS NULL OR NOT regexp_matches(inode_pct, '^\\d')
"""

MOUNT_CATALOG_SQL = """
SELECT host, mount, list_sort(list(DISTINCT fs_type)) AS fs_types, min(time) AS first_seen,
       max(time) AS last_seen, count(*) AS snapshots
FROM mount_snapshots GROUP BY host, mount
"""

FAULTY_MOUNTS_NOW_SQL = f"""
WITH kept AS ({KEPT_MOUNTS_SQL}),
latest AS (
  SELECT *, max(time) OVER (PARTITION BY host, mount) AS latest FROM kept
),
faulty AS (
  SELECT host, mount, time, options,
         CASE WHEN NOT coalesce(listable, false) THEN 1
              WHEN coalesce(split_part(options, ',', 1) = 'ro', false) THEN 2 ELSE 3 END AS cause
  FROM latest
  WHERE time = latest AND NOT (coalesce(listable, false)
                               AND coalesce(split_part(options, ',', 1) = 'rw', false))
),
first AS (SELECT host, mount, min(cause) AS cause FROM faulty GROUP BY host, mount)
SELECT f.host, f.mount, max(f.time) AS time,
       ['unlistable', 'read_only', 'other_options'][c.cause] AS reason, min(f.options) AS options
FROM faulty f JOIN first c ON f.host = c.host AND f.mount = c.mount AND f.cause = c.cause
GROUP BY f.host, f.mount, c.cause
"""

STALE_LOG_CURSORS_SQL = """
WITH ends AS (SELECT host, file, inode, max(line_no) AS last_line FROM log_lines GROUP BY ALL)
SELECT o.host, o.file, o.inode, o.next_line,
       CASE WHEN e.last_line IS NULL THEN 'no_such_inode' ELSE 'beyond_end' END AS reason
FROM log_offsets o LEFT JOIN ends e ON o.host = e.host AND o.file = e.file AND o.inode = e.inode
WHERE e.last_line IS NULL OR o.next_line > e.last_line + 1
"""

LOG_ROTATIONS_SQL = """
WITH inodes AS (
  SELECT host, file, inode, min(time) AS first_time, max(line_no) AS last_line
  FROM log_lines GROUP BY ALL
), ordered AS (
  SELECT *, lag(inode) OVER w AS previous_inode, lag(last_line) OVER w AS previous_last_line
  FROM inodes WINDOW w AS (PARTITION BY host, file ORDER BY first_time, inode)
)
SELECT host, file, previous_inode, inode, first_time, previous_last_line
FROM ordered WHERE previous_inode IS NOT NULL
"""

COLLECTION_RUN_GAPS_SQL = """
WITH paired AS (
  SELECT host, lag(time) OVER (PARTITION BY host ORDER BY time) AS gap_start, time AS gap_end
  FROM collection_runs
)
SELECT host, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes
FROM paired
WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 > 3
"""

DUPLICATE_AGENT_RUNS_SQL = """
SELECT host, date_trunc('minute', time) AS minute, count(*) AS runs, min(time) AS first_time,
       max(time) AS last_time
FROM collection_runs GROUP BY ALL HAVING count(*) > 1
"""
