"""Parquet tables of the fleet, one file or folder per table under a base path."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas

SCHEMAS = {
    "metric_lines": schemas.METRIC_LINES,
    "metric_points": schemas.METRIC_POINTS,
    "inventory_lines": schemas.INVENTORY_LINES,
    "check_rules": schemas.CHECK_RULES,
    "collection_runs": schemas.COLLECTION_RUNS,
    "mount_snapshots": schemas.MOUNT_SNAPSHOTS,
    "process_snapshots": schemas.PROCESS_SNAPSHOTS,
    "log_lines": schemas.LOG_LINES,
    "log_offsets": schemas.LOG_OFFSETS,
    "agent_settings": schemas.AGENT_SETTINGS,
    "agent_file_lines": schemas.AGENT_FILE_LINES,
}

ROWS_PER_TASK = 500_000


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session has cores.

    A Parquet file is split only at row-group boundaries, so a small table
    written as one row group is read by one task.  On a cluster reading large
    tables the scan already has many more partitions than cores and nothing is
    added; filters and column pruning still reach the scan below the
    round-robin exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def dealt(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """Deal about ``rows`` rows by ``columns`` to enough tasks, each with ``ROWS_PER_TASK`` or so.

    The session's number of shuffle partitions is fixed, so tasks that sort or group would need
    more memory with every row.  Where that number is enough, nothing changes.
    """
    tasks = ceil(rows / ROWS_PER_TASK)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, *columns)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one fleet table with its declared schema (no inference pass)."""
    return spread(spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name)))


def stream_table(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Read a folder of parquet files of one fleet table as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def stream_table_file(spark: SparkSession, base: str, name: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table under ``base``, which may be a file or a folder of files.

    The path is written as a pattern, since a stream takes a plain path for a folder.
    """
    return stream_table(spark, f"{table_path(base, name)[:-1]}[t]", name, files_per_trigger)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
