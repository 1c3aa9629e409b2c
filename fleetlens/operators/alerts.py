"""Alerts to the owners of hosts, sent once for each evaluation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import ts
from fleetlens.operators.versions import commit, committed

ALERTS = ("owner STRING, subject STRING, findings BIGINT, hosts BIGINT, worst_value DOUBLE, "
          "last_time TIMESTAMP")


def owner_alerts(findings: DataFrame, owners: DataFrame) -> DataFrame:
    """One alert per owner and check.

    ``owners`` has a row for each ``host`` and ``owner``; a finding goes to all owners of its host,
    or to none (null).
    """
    return findings.join(owners, "host", "left").groupBy("owner", "subject").agg(
        F.count("*").alias("findings"), F.count_distinct("host").alias("hosts"),
        F.max("item_value").alias("worst_value"), F.max("time").alias("last_time"))


def notify(spark: SparkSession, path: str, alerts: DataFrame, as_of: datetime) -> bool:
    """Add the alerts of an evaluation to the notification table unless it has them already."""
    evaluation = spark.createDataFrame([(as_of,)], "as_of TIMESTAMP")
    done = committed(spark, path, "evaluations", "as_of TIMESTAMP")
    if not done.where(F.col("as_of") == ts(as_of)).isEmpty():
        return False
    commit(spark, path, {"alerts": alerts.withColumn("as_of", ts(as_of)).write,
                         "evaluations": evaluation.write})
    return True


def notifications(spark: SparkSession, path: str) -> DataFrame:
    """All alerts sent so far with the evaluation (``as_of``) behind them."""
    return committed(spark, path, "alerts", f"{ALERTS}, as_of TIMESTAMP").drop("number")
