"""Jobs that mend and shrink the stored history, and memory modules to replace."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import utc
from fleetlens.operators import backfill, logs, retention, store, upsert
from fleetlens.plans.checks import DEDUPED_POINTS_SQL
from fleetlens.plans.common import MODULE, output_path, table
from fleetlens.plans.ingest import PARSED_RECORDS_SQL

#: Points are kept for ``KEEP`` before this time, older ones as summaries of ``WIDTH``.
COMPACT_AS_OF = utc("2024-05-06 12:30:00")
KEEP, WIDTH = timedelta(minutes=180), timedelta(minutes=10)
#: Recovered points have no arrival order; any other write of the same point wins.
RECOVERED_SEQ = -1


def _fresh_store(spark: SparkSession, base: str, name: str) -> str:
    """A new point store that holds the given points, so that each run has the same result."""
    path = f"{output_path(spark, name, base)}/{uuid.uuid4().hex}"
    upsert.merge_points(spark, table(spark, base, "metric_points"), path)
    return path


def recover_points(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Add points that only the agents' files have to the store at ``path``, and return them."""
    found = backfill.missing_points(
        backfill.file_points(table(spark, base, "agent_file_lines"),
                             table(spark, base, "agent_settings"), MODULE),
        store.read_points(spark, path)).checkpoint()
    upsert.merge_points(spark, found.withColumn("seq", F.lit(RECOVERED_SEQ).cast("long")), path)
    return found


def agent_file_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    """Points that never reached the store, recovered from agents' hourly files."""
    return recover_points(spark, base, _fresh_store(spark, base, "backfill"))


def compact_old_points_job(spark: SparkSession, base: str) -> DataFrame:
    """Replace points past the retention time by summaries, and return these."""
    path = _fresh_store(spark, base, "retention")
    retention.compact(spark, path, COMPACT_AS_OF, KEEP, WIDTH)
    return retention.summaries(spark, path)


def memory_module_errors_job(spark: SparkSession, base: str) -> DataFrame:
    """Correctable memory errors per host and module."""
    return logs.memory_module_errors(table(spark, base, "log_lines"))


# Reference SQL (DuckDB).  A common table expression gives file lines the shape of topic records.
AGENT_FILE_BACKFILL_SQL = f"""
WITH metric_lines AS (
  SELECT file AS topic_partition, line_no AS topic_offset, NULL AS ingest_time, text AS value
  FROM agent_file_lines
), timed AS (
  SELECT p.host, p.item, p.item_tag, p.item_value, p.topic_partition, p.topic_offset,
         timezone(coalesce(a.time_zone, 'UTC'), timezone('UTC', p.event_time)) AS time
  FROM ({PARSED_RECORDS_SQL}) p LEFT JOIN agent_settings a ON p.host = a.host
  WHERE p.module = 'host-health' AND p.host IS NOT NULL AND p.item IS NOT NULL
    AND p.item_value IS NOT NULL AND p.event_time IS NOT NULL
)
SELECT t.host, t.time, t.item,
       arg_max(t.item_value, (t.topic_partition, t.topic_offset)) AS item_value, t.item_tag
FROM timed t
WHERE NOT EXISTS (SELECT 1 FROM metric_points m WHERE isfinite(m.item_value) AND m.host = t.host
                  AND m.item = t.item AND m.item_tag IS NOT DISTINCT FROM t.item_tag
                  AND m.time = t.time)
GROUP BY t.host, t.time, t.item, t.item_tag
"""

COMPACT_OLD_POINTS_SQL = f"""
SELECT host, item, item_tag, to_timestamp(floor(epoch(time) / 600) * 600) AS bucket,
       count(*) AS points, min(item_value) AS min_value, max(item_value) AS max_value,
       avg(item_value) AS avg_value, arg_max(item_value, time) AS last_value
FROM ({DEDUPED_POINTS_SQL}) d
WHERE floor(epoch(time) / 600) * 600 + 600 <= epoch(TIMESTAMPTZ '2024-05-06 09:30:00+00')
GROUP BY ALL
"""

MEMORY_MODULE_ERRORS_SQL = r"""
WITH l AS (
  SELECT DISTINCT host, file, inode, line_no, time, line FROM log_lines
  WHERE file = '/var/log/messages' AND regexp_matches(line, '(?s)CE memory.+error')
)
SELECT host, nullif(regexp_extract(line, 'error on ([^ ]*)', 1), '') AS module,
       count(*) AS lines, CAST(sum(coalesce(TRY_CAST(nullif(regexp_extract(
         split_part(line, 'CE memory', 1), '(?:^| )([0-9]+) +$', 1), '') AS BIGINT), 1)) AS BIGINT)
         AS errors, min(time) AS first_time, max(time) AS last_time
FROM l GROUP BY ALL
"""
