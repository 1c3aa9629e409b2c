"""Loaders and default parameters shared by the jobs."""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.columns import utc
from fleetlens.session import use_utc, work_dir
from fleetlens.sources.inventory import load_inventory
from fleetlens.sources.rules import collect_rules, switched_on
from fleetlens.sources.tables import read_table

# Default evaluation time and replay series of the collection hour.
AS_OF = utc("2024-05-06 10:00:00")
REPLAY_START = utc("2024-05-06 09:10:00")
REPLAY_END = utc("2024-05-06 10:00:00")
STEP = timedelta(minutes=10)
MODULE = "host-health"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


def inventory(spark: SparkSession, base: str) -> DataFrame:
    return load_inventory(table(spark, base, "inventory_lines"))


def rules_in_force(spark: SparkSession, base: str):
    """Rules switched on in ``check_rules``, as plan parameters."""
    return collect_rules(switched_on(table(spark, base, "check_rules")))


def output_path(spark: SparkSession, name: str, base: str | None = None) -> str:
    """Folder of a job's output in the shared work folder, one per input base."""
    if base is None:
        return f"{work_dir(spark)}/{name}"
    digest = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{name}/{digest}"
