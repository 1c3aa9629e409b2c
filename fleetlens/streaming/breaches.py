"""Threshold findings per evaluation window, as points stream in.

Each micro-batch merges its points into a last-write-wins store.  Event time has progressed to the
latest point's time.  An evaluation time is final once progress has passed it by the stated
lateness; it is then evaluated once.  Points that arrive even later are not lost: the final times
whose windows they fall into are evaluated again, which is marked as a correction.

A batch's findings, the times it evaluated and its progress are saved together, so a batch that
stops half-way is made again as a whole.  The last evaluation of a time counts.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.replay import findings_over_time, tick_count, tick_range
from fleetlens.operators.store import read_points
from fleetlens.operators.upsert import merge_points
from fleetlens.operators.versions import commit, committed
from fleetlens.schemas import TIMED_FINDINGS
from fleetlens.sources.rules import Rule
from fleetlens.sources.tables import path_exists

EVALUATIONS = "as_of TIMESTAMP, correction BOOLEAN"


class WindowBreaches:
    """Streaming evaluation of threshold rules at ``start, start + step, ... <= end``."""

    def __init__(self, rules: list[Rule], start: datetime, end: datetime, step: timedelta,
                 root: str, lateness: timedelta = timedelta(0)):
        self.rules = [r for r in rules if not r.is_absence]
        self.items = sorted({r.item for r in self.rules})
        self.lookback = max((r.lookback for r in self.rules), default=timedelta(0))
        self.start, self.step, self.lateness = start, step, lateness
        self.ticks = [start + k * step for k in range(tick_count(start, end, step))]
        self.store = f"{root}/points"
        self.out = f"{root}/findings"

    def _evaluate(self, spark: SparkSession, ticks: list[datetime]) -> DataFrame:
        """Findings at some of the evaluation times; neighbouring ones share a scan."""
        found = spark.createDataFrame([], TIMED_FINDINGS)
        if not self.rules or not path_exists(spark, self.store):
            return found
        nobody = spark.createDataFrame([], "hostname STRING")
        firsts = [t for t in ticks if t - self.step not in ticks]
        lasts = [t for t in ticks if t + self.step not in ticks]
        for first, last in zip(firsts, lasts):
            points = read_points(spark, self.store, self.items, first - self.lookback, last)
            found = found.union(findings_over_time(points, nobody, self.rules, first, last, self.step))
        return found

    def _at(self, seconds: int) -> datetime:
        return datetime.fromtimestamp(seconds, self.start.tzinfo)

    def evaluations(self, spark: SparkSession) -> DataFrame:
        """Every evaluation made, with its ``number`` in order and whether it is a correction."""
        return committed(spark, self.out, "evaluations", EVALUATIONS)

    def _evaluated(self, spark: SparkSession) -> set[datetime]:
        return {self._at(r[0]) for r in self.evaluations(spark).select(
            F.unix_seconds("as_of")).distinct().collect()}

    def _touched(self, batch: DataFrame) -> set[datetime]:
        """Evaluation times whose windows hold a point of the batch."""
        points = batch.where(F.col("item").isin(self.items))
        ticks = points.select(F.explode(tick_range(F.col("time"), self.start, self.step, self.lookback,
                                                   len(self.ticks)))).distinct().collect()
        return {self.start + int(r[0]) * self.step for r in ticks}

    def start_query(self, points: DataFrame, checkpoint: str) -> StreamingQuery:
        def on_batch(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            merge_points(spark, batch, self.store)
            progress = committed(spark, self.out, "progress", "seconds BIGINT").select("seconds")
            latest = batch.select(F.unix_seconds("time").alias("seconds")).union(progress).agg(
                F.max("seconds")).first()[0]
            if latest is None or not self.ticks:
                return
            final = [t for t in self.ticks if t + self.lateness <= self._at(latest)]
            done = self._evaluated(spark)
            again = self._touched(batch) & done
            due = [t for t in final if t not in done or t in again]
            commit(spark, self.out, {
                "findings": self._evaluate(spark, due).write,
                "evaluations": spark.createDataFrame([(t, t in done) for t in due],
                                                     EVALUATIONS).write,
                "progress": spark.createDataFrame([(latest,)], "seconds BIGINT").write})

        return points.writeStream.foreachBatch(on_batch).option(
            "checkpointLocation", checkpoint).trigger(availableNow=True).start()

    def emitted(self, spark: SparkSession) -> DataFrame:
        """Findings at the final evaluation times, each as last evaluated."""
        last = self.evaluations(spark).groupBy("as_of").agg(F.max("number").alias("number"))
        return committed(spark, self.out, "findings", TIMED_FINDINGS).join(
            last, ["as_of", "number"], "left_semi").drop("number")

    def results(self, spark: SparkSession) -> DataFrame:
        """Findings at all times; those not final yet are evaluated from what has arrived."""
        done = self._evaluated(spark)
        return self.emitted(spark).unionByName(
            self._evaluate(spark, [t for t in self.ticks if t not in done]))
