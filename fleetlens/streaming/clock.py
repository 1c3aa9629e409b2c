"""Evaluations driven by a clock rather than by arriving data.

Absence cannot be detected from the metric stream itself: a silent fleet sends
nothing and never advances a watermark.  A clock stream fires one micro-batch
per tick; each batch evaluates the stored points at its tick time and writes
the findings of that tick (overwriting the tick's partition), so a restart from
the checkpoint continues with the next tick and never repeats one.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.columns import ts


def clock(spark: SparkSession, start: datetime, step: timedelta) -> DataFrame:
    """One row per micro-batch: tick ``start + batch * step``.

    ``rate-micro-batch`` derives the tick from the batch id, so ticks are
    deterministic and resume from the checkpoint.  In production a processing
    time trigger of ``step`` runs one batch per step.
    """
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .option("startTimestamp", int(start.timestamp() * 1000))
        .option("advanceMillisPerBatch", int(step / timedelta(milliseconds=1)))
        .load()
        .select(F.col("timestamp").alias("tick"))
    )


def tick_folder(tick: datetime) -> str:
    return "as_of=" + tick.strftime("%Y%m%dT%H%M%SZ")


def tick_label(tick: Column) -> Column:
    """A tick column rendered like the label of ``tick_folder`` (UTC session)."""
    return F.date_format(tick, "yyyyMMdd'T'HHmmss'Z'")


def evaluate_on_clock(spark: SparkSession, evaluate: Callable[[datetime], DataFrame],
                      out_path: str, checkpoint: str, start: datetime, end: datetime,
                      step: timedelta, trigger_seconds: float = 0) -> StreamingQuery:
    """Run ``evaluate(tick)`` for each tick up to ``end`` and store it under its tick.

    ``evaluate`` returns the findings of one evaluation time; the tick is added
    as ``as_of``.  Ticks after ``end`` are ignored.
    """
    stop_at = end

    def on_tick(batch: DataFrame, batch_id: int) -> None:
        tick = start + batch_id * step
        if tick > stop_at:
            return
        findings = evaluate(tick).select(ts(tick).alias("as_of"), "*")
        findings.write.mode("overwrite").parquet(f"{out_path}/{tick_folder(tick)}")

    return (
        clock(spark, start, step).writeStream.foreachBatch(on_tick)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )


def read_ticks(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """All stored tick results (the ``as_of`` folder level is only a label)."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(out_path)
