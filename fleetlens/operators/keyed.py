"""Tables with one row per key, divided into parts by a hash of the key.

A merge reads and rewrites only the parts that its batch touches, so a small batch costs little
however large the table is.  Readers see a merge as a whole or not at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.versions import commit, commits, committed

#: Parts of a table.  A table keeps the number that it was started with.
PARTS = 32


def read_parts(spark: SparkSession, path: str, schema: str, touched: list[int] | None = None
               ) -> DataFrame:
    """The table's rows, or those of the parts in ``touched``; only current files are read."""
    last = committed(spark, path, "parts", "part INT").groupBy("part").agg(
        F.max("number").alias("number")).join(commits(spark, path), "number")
    if touched is not None:
        last = last.where(F.col("part").isin(touched))
    folders = [f"{path}/rows/version={r['version']}/part={r['part']}" for r in last.collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def merge_parts(spark: SparkSession, path: str, batch: DataFrame, keys: list[str], schema: str,
                combine: Callable[[DataFrame], DataFrame], parts: int = PARTS,
                **others: DataFrameWriter) -> None:
    """Merge a batch into the table at ``path``.

    ``combine`` makes one row per key out of old and new rows together.  ``keys`` choose a row's
    part; null is a value like any other.  ``others`` are writers of tables that change together
    with this one.
    """
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias("part")
    batch = batch.checkpoint()
    found = batch.select(part).distinct()
    touched = [r["part"] for r in found.collect()]
    if not touched:
        return
    merged = combine(read_parts(spark, path, schema, touched).unionByName(batch))
    commit(spark, path, {
        "rows": merged.select("*", part).hint("rebalance", "part").write.partitionBy("part"),
        "parts": found.write, **others})
