"""The metric topic as a table of records, from Kafka or from line files.

Records have the shape ``topic_partition, topic_offset, ingest_time, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.ranges import numbered


def from_kafka_rows(kafka: DataFrame) -> DataFrame:
    """Project rows of Spark's Kafka source (batch or stream) to topic records."""
    return kafka.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("ingest_time"),
        F.col("value").cast("string").alias("value"),
    )


def kafka_records(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """All records that the metric topic holds now.  Needs the Kafka connector, too."""
    return from_kafka_rows(
        spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic).load())


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Stream the metric topic.  Needs the Spark Kafka connector on the classpath.

    Producers should key records by host so that one host's records keep their
    order within a partition; Spark's checkpoint then tracks offsets, so the
    stream itself introduces no redeliveries.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return from_kafka_rows(raw)


def line_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read wire-line text files (any folder depth) as topic records.

    Lines take their file's modification time as arrival time.  Offsets grow with that time, then
    with the file's name and the place in the file, so of two writes the later one wins however
    Spark reads the files.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    text = reader.text(path).select(
        "value", "_metadata.file_modification_time", "_metadata.file_path",
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("place"))
    order = [F.col(c) for c in ("file_modification_time", "file_path", "file_block_start", "place")]
    return numbered(text, order, "topic_offset").select(
        F.lit(0).alias("topic_partition"), "topic_offset",
        F.col("file_modification_time").alias("ingest_time"),
        "value",
    )
