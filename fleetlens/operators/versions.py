"""Tables under one folder that change together.

A change writes its tables under a new version and then adds one row to the commit log.  Readers
take only versions in the log, so a change shows as a whole or not at all, and one that stopped
half-way is simply made again.  Files of older versions stay until the cluster cleans the folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import path_exists

COMMITS = "number BIGINT, version STRING"


def commits(spark: SparkSession, path: str) -> DataFrame:
    """Committed versions under ``path``, numbered in their order."""
    if not path_exists(spark, f"{path}/commits"):
        return spark.createDataFrame([], COMMITS)
    return spark.read.schema(COMMITS).parquet(f"{path}/commits")


def commit(spark: SparkSession, path: str, tables: dict[str, DataFrameWriter]) -> None:
    """Write all ``tables`` as one new version.  One job at a time may change a folder."""
    version = uuid.uuid4().hex
    for name, writer in tables.items():
        writer.parquet(f"{path}/{name}/version={version}")
    last = commits(spark, path).agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(last + 1, version)], COMMITS).coalesce(1).write.mode("append").parquet(
        f"{path}/commits")


def committed(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    """Rows of one table from all committed versions, with the ``number`` of each."""
    known = commits(spark, path)
    if not path_exists(spark, f"{path}/{name}"):
        return spark.createDataFrame([], f"{schema}, number BIGINT")
    rows = spark.read.schema(f"{schema}, version STRING").parquet(f"{path}/{name}")
    return rows.join(known, "version").drop("version")


def latest(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    """The table as the last change left it."""
    last = commits(spark, path).agg(F.max("number")).first()[0]
    return committed(spark, path, name, schema).where(F.col("number") == F.lit(last)).drop("number")
