"""Streaming jobs.  Each keeps its checkpoint and tables under the work folder
(one set per input base), runs until the available input is processed, and
returns the table it maintains.  Running a job again resumes from its
checkpoint and returns the same table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import utc
from fleetlens.operators import checks
from fleetlens.operators.store import read_points
from fleetlens.plans.agent import MEMORY_ERROR_COUNTS_SQL, MOUNT_METRICS_SQL
from fleetlens.plans.checks import DEDUPE_POINTS_SQL
from fleetlens.plans.findings import FINDINGS_OVER_TIME_SQL, _replay_sql
from fleetlens.plans.ingest import INGEST_METRIC_LINES_SQL
from fleetlens.plans.common import (MODULE, REPLAY_END, REPLAY_START, STEP, inventory,
                                    output_path, rules_in_force, table)
from fleetlens.schemas import FINDINGS
from fleetlens.session import use_utc
from fleetlens.sources.tables import stream_table_file
from fleetlens.streaming import clock, ingest, memory, merges
from fleetlens.streaming.breaches import WindowBreaches
from fleetlens.streaming.runner import finish, run_batches

BREACH_END = utc("2024-05-06 10:20:00")
#: How late a point may be before the windows that it belongs to are final.
LATENESS = timedelta(hours=3)


def _paths(spark: SparkSession, name: str, base: str) -> tuple[str, str]:
    root = output_path(spark, f"streams/{name}", base)
    return root, f"{root}/_checkpoint"


def stream_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    root, ck = _paths(spark, "ingest", base)
    lines = stream_table_file(spark, base, "metric_lines")
    finish(ingest.store_records(ingest.ingest_stream(lines, MODULE), f"{root}/points", ck))
    return ingest.stored_records(spark, f"{root}/points").select(
        "topic_partition", "seq", "host", "time", "item", "item_value", "item_tag")


def stream_dedupe_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    root, ck = _paths(spark, "dedupe_upsert", base)
    points = stream_table_file(spark, base, "metric_points")
    finish(merges.upsert_points(points, f"{root}/points", ck))
    return read_points(spark, f"{root}/points").drop("date")


def stream_mount_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    root, ck = _paths(spark, "mount_metrics", base)
    snapshots = stream_table_file(spark, base, "mount_snapshots")
    finish(ingest.append_points(ingest.mount_metrics_stream(snapshots), f"{root}/points", ck))
    return read_points(spark, f"{root}/points").select(
        "host", "time", "item", "item_value", "item_tag", "seq")


def stream_memory_counts_job(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    root, ck = _paths(spark, "memory_counts", base)
    runs = stream_table_file(spark, base, "collection_runs")
    lines = stream_table_file(spark, base, "log_lines")
    finish(memory.keep_runs(runs, root, f"{ck}/runs"))
    offsets = table(spark, base, "log_offsets")
    finish(memory.keep_error_lines(lines, offsets, root, f"{ck}/lines"))
    memory.save_cursors(spark, root, offsets)
    return memory.read_counts(spark, root)


def stream_window_breaches_job(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    root, ck = _paths(spark, "window_breaches", base)
    job = WindowBreaches(rules_in_force(spark, base), REPLAY_START, BREACH_END, STEP, root,
                         LATENESS)
    points = stream_table_file(spark, base, "metric_points")
    finish(job.start_query(points, ck))
    return job.results(spark)


def _on_clock(spark: SparkSession, base: str, name: str, evaluate, schema: str) -> DataFrame:
    use_utc(spark)
    root, ck = _paths(spark, name, base)
    n = int((REPLAY_END - REPLAY_START) / STEP) + 1
    query = clock.evaluate_on_clock(spark, evaluate, f"{root}/ticks", ck, REPLAY_START,
                                    REPLAY_END, STEP)
    run_batches(query, n)
    return clock.read_ticks(spark, f"{root}/ticks", schema)


def stream_silent_hosts_job(spark: SparkSession, base: str) -> DataFrame:
    points = table(spark, base, "metric_points")
    hosts = inventory(spark, base)

    def evaluate(tick):
        return checks.silent_hosts(points, hosts, tick).select("subject", "host", "time")

    return _on_clock(spark, base, "silent_hosts", evaluate,
                     "as_of TIMESTAMP, subject STRING, host STRING, time TIMESTAMP")


def stream_health_summary_job(spark: SparkSession, base: str) -> DataFrame:
    points = table(spark, base, "metric_points")
    hosts = inventory(spark, base)
    rules = rules_in_force(spark, base)

    def evaluate(tick):
        return checks.health_summary(points, hosts, rules, tick)

    return _on_clock(spark, base, "health_summary", evaluate, "as_of TIMESTAMP, " + FINDINGS)



# Reference SQL (DuckDB): a stream's final table equals its batch counterpart.
STREAM_INGEST_SQL = INGEST_METRIC_LINES_SQL
STREAM_DEDUPE_UPSERT_SQL = DEDUPE_POINTS_SQL
STREAM_MOUNT_METRICS_SQL = MOUNT_METRICS_SQL
STREAM_MEMORY_COUNTS_SQL = MEMORY_ERROR_COUNTS_SQL
STREAM_HEALTH_SUMMARY_SQL = FINDINGS_OVER_TIME_SQL
STREAM_WINDOW_BREACHES_SQL = _replay_sql("2024-05-06 09:10:00", "2024-05-06 10:20:00",
                                         "SELECT * FROM thr")
STREAM_SILENT_HOSTS_SQL = _replay_sql("2024-05-06 09:10:00", "2024-05-06 10:00:00",
                                      "SELECT as_of, subject, host, time FROM absent")
