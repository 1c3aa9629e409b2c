"""Tables kept in the session's shared work folder between the steps of one job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import work_dir


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One of the text, page, vector or conversation tables under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    This cuts the lineage: later steps start from the files, also after executors are
    lost.  The cluster cleans the folder; nothing is removed here, since the result may
    still be read.  ``options`` are those of the Parquet writer.
    """
    path = f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
