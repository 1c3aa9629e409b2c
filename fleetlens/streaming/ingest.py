"""Streaming ingest of the metric topic and of file-system snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.ingest import parse_records
from fleetlens.operators.observations import mount_metrics
from fleetlens.operators.store import with_date
from fleetlens.operators.versions import commit, committed, latest
from fleetlens.schemas import INGESTED_POINTS

RECORD_KEY = ["topic_partition", "seq"]
#: Ranges of offsets seen so far, both ends included.
SEEN = "topic_partition INT, low BIGINT, high BIGINT"
#: Offsets whose ranges are found in one task.
OFFSETS_TOGETHER = 1 << 20


def ingest_stream(lines: DataFrame, module: str) -> DataFrame:
    """Typed points from a stream of topic records, redelivered ones included.

    Records that hold no point keep only their partition and offset, which tell what was seen.
    """
    parsed = parse_records(lines.withColumn(
        "value", F.when(F.col("value").contains(module), F.col("value"))))
    valid = ((F.col("module") == module) & F.col("host").isNotNull() & F.col("item").isNotNull()
             & F.col("item_value").isNotNull())
    point = {"host": F.col("host"), "time": F.coalesce("event_time", "ingest_time"),
             "item": F.col("item"), "item_value": F.col("item_value"), "item_tag": F.col("item_tag")}
    return parsed.select("topic_partition", F.col("topic_offset").alias("seq"),
                         *(F.when(valid, c).alias(name) for name, c in point.items()))


def offset_ranges(records: DataFrame) -> DataFrame:
    """Ranges of neighbouring offsets among records; long ones come in pieces."""
    together = F.floor(F.col("seq") / OFFSETS_TOGETHER).alias("piece")
    place = F.row_number().over(Window.partitionBy("topic_partition", "piece").orderBy("seq"))
    return records.select(*RECORD_KEY, together).distinct().withColumn(
        "run", F.col("seq") - place).groupBy("topic_partition", "piece", "run").agg(
        F.min("seq").alias("low"), F.max("seq").alias("high")).select("topic_partition", "low", "high")


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges that touch or overlap."""
    earlier = Window.partitionBy("topic_partition").orderBy("low", "high")
    end = F.max("high").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("low") <= end + 1, 0).otherwise(1)
    return ranges.withColumn("apart", apart).withColumn("run", F.sum("apart").over(earlier)).groupBy(
        "topic_partition", "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop(
        "run")


def store_records(points: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append each record of a point stream once, however late it or its copies arrive.

    The ranges of offsets seen are saved together with a batch's points, in a table ``seen`` beside
    the point table, so no stored point is read again.  A batch that is run again after a failure
    finds its offsets there or has left nothing.  There are few ranges: one a topic partition, and
    one more for each gap that is still open.
    """
    root, name = table_path.rsplit("/", 1)

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        seen = latest(spark, root, "seen", SEEN)
        known = seen.groupBy("topic_partition").agg(
            F.collect_list(F.struct("low", "high")).alias("ranges"))
        is_known = F.exists("ranges", lambda r: F.col("seq").between(r["low"], r["high"]))
        new = batch.where("item is not null").join(known, "topic_partition", "left").where(
            ~F.coalesce(is_known, F.lit(False))).drop("ranges").dropDuplicates(RECORD_KEY)
        commit(spark, root, {
            name: with_date(new).hint("rebalance", "item", "date").write.partitionBy("item", "date"),
            "seen": merged_ranges(offset_ranges(batch).union(seen)).write})
        batch.unpersist()

    return points.writeStream.foreachBatch(append).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stored_records(spark: SparkSession, table_path: str) -> DataFrame:
    """The records that ``store_records`` has appended."""
    root, name = table_path.rsplit("/", 1)
    return committed(spark, root, name, f"{INGESTED_POINTS}, date DATE").drop("number")


def append_points(points: DataFrame, table_path: str, checkpoint: str,
                  available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append a point stream to the table partitioned by item and UTC date."""
    writer = (
        with_date(points).writeStream.format("parquet")
        .option("path", table_path).option("checkpointLocation", checkpoint)
        .partitionBy("item", "date").outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def mount_metrics_stream(snapshots: DataFrame) -> DataFrame:
    """Derived disk metrics of arriving snapshots (stateless, row for row)."""
    return mount_metrics(snapshots)
