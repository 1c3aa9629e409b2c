"""Memory error counts from streams of agent runs and of log lines.

Runs and lines may arrive in any order, and a line before or after its run.  Each batch keeps
what the counts need of it in a folder of its own: runs, new error lines, and how far each log
was read.  A batch that is run again replaces its folder.  Counts and cursors are derived from
these folders, and a line counts once by its identity however often it was shipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.logs import (LOG_KEY, MEMORY_CE_PATTERN, MEMORY_LOG, advance_log_offsets,
                                      memory_error_counts, new_log_lines, unique_lines)
from fleetlens.operators.versions import commit, latest
from fleetlens.schemas import COLLECTION_RUNS, LOG_LINES, LOG_OFFSETS
from fleetlens.sources.tables import path_exists


def _each_batch(stream: DataFrame, checkpoint: str, keep) -> StreamingQuery:
    return stream.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()


def keep_runs(runs: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep the agent runs of a stream."""
    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/runs/batch={batch_id}")

    return _each_batch(runs, checkpoint, keep)


def keep_error_lines(log_lines: DataFrame, initial_offsets: DataFrame, root: str,
                     checkpoint: str) -> StreamingQuery:
    """Keep unread memory error lines of a stream, and the last line of each log in it."""
    def keep(batch: DataFrame, batch_id: int) -> None:
        errors = batch.where((F.col("file") == MEMORY_LOG) & F.col("line").rlike(MEMORY_CE_PATTERN))
        new_log_lines(errors, initial_offsets).write.mode("overwrite").parquet(
            f"{root}/errors/batch={batch_id}")
        batch.groupBy(*LOG_KEY).agg(F.max("line_no").alias("line_no")).write.mode(
            "overwrite").parquet(f"{root}/read/batch={batch_id}")

    return _each_batch(log_lines, checkpoint, keep)


def _kept(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches kept under ``path``; empty before the first one."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """One point for each readable run that has arrived, with its error lines so far."""
    return memory_error_counts(_kept(spark, f"{root}/runs", COLLECTION_RUNS),
                               unique_lines(_kept(spark, f"{root}/errors", LOG_LINES)))


def current_cursors(spark: SparkSession, root: str, initial: DataFrame) -> DataFrame:
    """The cursors after all lines that have arrived."""
    return advance_log_offsets(_kept(spark, f"{root}/read", LOG_LINES), initial)


def save_cursors(spark: SparkSession, root: str, initial: DataFrame) -> None:
    """Save the cursors after all lines that have arrived, for whoever reads the logs next."""
    commit(spark, f"{root}/cursors", {"offsets": current_cursors(spark, root, initial).write})


def saved_cursors(spark: SparkSession, root: str) -> DataFrame:
    """The cursors as last saved."""
    return latest(spark, f"{root}/cursors", "offsets", LOG_OFFSETS)
