"""Hand-built inputs with hand-derived results: lines to findings, raw observations to
metrics.  Every row here is made up for the test."""

from datetime import datetime

from pyspark.sql import functions as F

from fleetlens.functions.columns import utc
from fleetlens.operators import checks, ingest, points
from fleetlens.sources.inventory import load_inventory
from fleetlens.sources.rules import DEFAULT_RULES

MODULE = "host-health"
LINES = [
    "host-health|web1|20240101000600|disk_status|0|/",
    "host-health|web1|20240101001200|disk_status|1|/data",
    "host-health|web2|20240101000700|disk_status|0|/",
    "host-health|db1|20240101000500|disk_status|1|/",
    "host-health|web1|20240101000600|fs_usage|0.8|/data",
    "host-health|web1|20240101001100|fs_usage|0.8|/data",
    "host-health|web1|20240101001200|fs_usage|1|/data",
    "host-health|web1|20240101001300|fs_usage|0.79|/data",
    "host-health|web2|20240101001000|fs_usage|0.95|/",
    "host-health|web2|20240101001000|fs_usage|0.5|/",
    "host-health|web2|20240101001500|inode_usage|0.1|/",
    "host-health|web2|20240101001400|inode_usage|0.9",
    "host-health|web1|20240101000800|memory_ce_cnt|2",
    "host-health|web1|20240101000900|memory_ce_cnt|2",
    "host-health|web2|20240101000900|memory_ce_cnt|0",
    "host-health|ghost|20240101001400|zombie_cnt|0",
    "host-health|web1|20240101001600|zombie_cnt|5",
    "host-health-v2|web1|20240101001400|zombie_cnt|9",
    "unrelated log line",
    "host-health|web1|20240101001400|",
    "host-health|web1|20240101001400|fs_usage|NaN|/",
    "host-health|web2|badtime|zombie_cnt|3",
]
INVENTORY = ["# fleet", "hostname,role", "web1,web", "web2,web", "db1,db", "#old1,web",
             "idle1# spare"]
AS_OF = utc("2024-01-01 00:15:00")


def t(hhmm: str) -> datetime:
    return datetime(2024, 1, 1, int(hhmm[:2]), int(hhmm[3:5]), int(hhmm[6:8] or 0))


def _lines(spark):
    arrival = utc("2024-01-01 00:14:30")
    rows = [(0, i + 1, arrival, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "topic_partition INT, topic_offset BIGINT, "
                                       "ingest_time TIMESTAMP, value STRING")


def _inventory(spark, extra=()):
    rows = [("inv.csv", i + 1, v) for i, v in enumerate(list(INVENTORY) + list(extra))]
    return load_inventory(spark.createDataFrame(rows, "file STRING, line_no BIGINT, text STRING"))


def _points(spark):
    return ingest.ingest_metric_lines(_lines(spark), MODULE)


def test_ingest_keeps_valid_lines_and_dedupe_overwrites(spark):
    ingested = _points(spark)
    assert ingested.count() == 18
    assert points.dedupe_points(ingested).count() == 17
    fallback = ingested.where(F.col("host") == "web2").where(F.col("item") == "zombie_cnt")
    assert [r["time"] for r in fallback.collect()] == [t("00:14:30")]


def test_inventory_parse(spark):
    names = [r["hostname"] for r in _inventory(spark).orderBy("line_no").collect()]
    assert names == ["web1", "web2", "db1", "idle1"]


def test_health_summary_golden(spark):
    got = checks.health_summary(_points(spark), _inventory(spark), list(DEFAULT_RULES), AS_OF)
    want = {
        ("check_server", "db1", t("00:10:00"), None, None, None),
        ("check_server", "idle1", t("00:10:00"), None, None, None),
        ("disk", "db1", t("00:05:00"), 1.0, "/", None),
        ("disk", "web1", t("00:12:00"), 1.0, "/data", None),
        ("fs_usage", "web1", t("00:11:00"), 0.8, "/data", "80.0%"),
        ("fs_usage", "web1", t("00:12:00"), 1.0, "/data", "100.0%"),
        ("inode_usage", "web2", t("00:15:00"), 0.1, "/", "10.0%"),
        ("ce_cnt", "web1", t("00:09:00"), 2.0, None, None),
        ("zombie_cnt", "ghost", t("00:14:00"), 0.0, None, None),
        ("zombie_cnt", "web2", t("00:14:30"), 3.0, None, None),
    }
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want)
    assert set(rows) == want


def test_total_outage_reports_every_listed_host_with_null_time(spark):
    late = utc("2024-01-01 02:00:00")
    got = checks.health_summary(_points(spark), _inventory(spark), list(DEFAULT_RULES), late)
    rows = got.collect()
    assert sorted(r["host"] for r in rows) == ["db1", "idle1", "web1", "web2"]
    assert all(r["subject"] == "check_server" and r["time"] is None for r in rows)


def test_host_listed_twice_gives_two_rows(spark):
    inv = _inventory(spark, extra=["idle1,spare"])
    got = checks.silent_hosts(_points(spark), inv, AS_OF)
    assert [r["host"] for r in got.collect()].count("idle1") == 2


def test_no_rules_gives_empty_table_with_full_schema(spark):
    got = checks.health_summary(_points(spark), _inventory(spark), [], AS_OF)
    assert got.count() == 0
    assert got.columns == ["subject", "host", "time", "item_value", "item_tag", "value_text"]


def test_raising_a_threshold_never_adds_a_finding(spark):
    from dataclasses import replace

    base = [r for r in DEFAULT_RULES if r.subject == "fs_usage"][0]
    low = checks.breaches(_points(spark), base, AS_OF).collect()
    high = checks.breaches(_points(spark), replace(base, threshold=0.9), AS_OF).collect()
    assert set(map(tuple, high)) <= set(map(tuple, low))


MOUNTS = [
    ("/", "xfs", "85%", "7%", True, "rw,relatime", 0.85, 0.07, 0.0),
    ("/efi", "vfat", "3%", "-", True, "rw", 0.03, None, 0.0),
    ("/data", "ext4", "100%", "12%", True, "ro,relatime", 1.0, 0.12, 1.0),
    ("/mnt/nfs", "nfs", "40", "0%", False, "rw", 0.4, 0.0, 1.0),
    ("/dev/shm", "tmpfs", "0%", "1%", True, "rw", None, None, None),
    ("/home/runner", "xfs", "99%", "50%", True, "rw", None, None, None),
    ("/gluster", "fuse.glusterfs", "90%", "9%", True, "rw", None, None, None),
    ("/odd", "xfs", None, "5%", None, None, None, 0.05, 1.0),
]


def test_report_order_follows_rules_then_keys(spark):
    got = checks.report_order(
        checks.health_summary(_points(spark), _inventory(spark), list(DEFAULT_RULES), AS_OF),
        list(DEFAULT_RULES)).collect()
    rank = {r.subject: i for i, r in enumerate(DEFAULT_RULES)}
    keys = [(rank[r["subject"]], r["host"], r["item_value"] if r["item_value"] is not None
             else float("-inf"), r["item_tag"] or "") for r in got]
    assert keys == sorted(keys)
    assert got[0]["subject"] == "check_server"
