"""Incidents, outages, warnings, log wording and misjudged findings on rows worked out by hand."""

from datetime import timedelta

from pyspark.sql import functions as F

from fleetlens.functions.columns import utc
from fleetlens.operators import incidents, misjudged
from fleetlens.schemas import AGENT_SETTINGS, LOG_LINES, METRIC_LINES, METRIC_POINTS
from fleetlens.sources import tables
from fleetlens.sources.rules import Rule
from tests.test_reports import rows

TEN = utc("2024-05-06 10:00:00")
DISK = Rule("DISK", "disk", "disk_status", 1.0, 20, by_tag=True)
ZOMBIES = Rule("ZOMBIES", "zombie_cnt", "zombie_cnt", 0.0, 10)
ABSENT = Rule("SERVER", "check_server", "disk_status", None, 10)


def at(minutes):
    return TEN + timedelta(minutes=minutes)


def points(spark, *some):
    """Points from ``(host, minutes after ten, item, value, tag)``, later ones written later."""
    return spark.createDataFrame([(i, host, at(m), item, value, tag)
                                  for i, (host, m, item, value, tag) in enumerate(some)],
                                 METRIC_POINTS)


def hosts(spark, *names):
    return spark.createDataFrame([(name,) for name in names], "hostname STRING")


def test_incidents_join_breaches_and_silences_a_gap_apart(spark):
    data = points(
        spark,
        ("a", -60, "disk_status", 1.0, "/x"), ("a", -55, "disk_status", 0.0, "/x"),
        ("a", -45, "disk_status", 0.0, "/x"),     # ten minutes are no silence yet
        ("a", -45, "zombie_cnt", 2.0, None),      # 15 minutes after the first breach: a new one
        ("a", -35, "zombie_cnt", 0.0, None),      # a value of 0 breaches nothing
        ("a", -35, "disk_status", 1.0, None),     # no mount: a heartbeat, but no breach
        ("a", -35, "disk_status", 1.0, "/x"),     # ten minutes later: joins the one before
        ("a", -15, "disk_status", 0.0, "/x"), ("a", -5, "disk_status", 0.0, "/x"),
        ("b", -30, "disk_status", 0.0, "/x"), ("c", -30, "disk_status", 0.0, "/x"),
        ("b", 1, "zombie_cnt", 5.0, None),        # after the time asked for
    )
    found = incidents.host_incidents(data, hosts(spark, "a", "b", "b", "d"), [DISK, ZOMBIES], TEN)
    assert rows(found, "host", "start_time", "end_time", "subjects", "breaches",
                "silent_minutes") == [
        ("a", at(-60), at(-60), ["disk"], 1, 0.0),
        ("a", at(-45), at(-15), ["check_server", "disk", "zombie_cnt"], 2, 20.0),
        ("b", at(-30), at(0), ["check_server"], 0, 30.0),
    ]
    assert incidents.host_incidents(data.limit(0), hosts(spark, "a"), [], TEN).count() == 0


def test_warnings_compare_last_heartbeats_with_all(spark):
    day = 24 * 60
    data = points(
        spark,
        *(("a", -m, "disk_status", 0.0, "/x") for m in (60, 55, 50)),
        ("a", -52, "zombie_cnt", 3.0, None),
        ("a", -3 * day, "disk_status", 1.0, "/x"),     # a last one, flagged by itself
        ("a", -5, "disk_status", 1.0, "/x"),           # too late to tell whether it is a last one
        ("x", -50, "disk_status", 1.0, "/x"),          # not listed
    )
    found = incidents.silence_warnings(data, hosts(spark, "a", "b"), [DISK, ZOMBIES], TEN)
    assert rows(found) == [("DISK", 4, 1, 2, 1, 2.0), ("ZOMBIES", 4, 1, 2, 1, 2.0)]
    none = incidents.silence_warnings(data.limit(0), hosts(spark), [DISK], TEN)
    assert rows(none) == [("DISK", 0, 0, 0, 0, None)]


def test_outages_count_silent_hosts_of_each_rack(spark):
    racks = spark.createDataFrame([("a", "r1"), ("b", "r1"), ("b", "r2"), ("c", None), ("d", None)],
                                  "host STRING, rack STRING")
    settings = spark.createDataFrame([("a", "dc1", None, None), ("b", "dc1", None, None)],
                                     AGENT_SETTINGS)
    beats = [(host, -m, "disk_status", 0.0, "/x") for host in "abc" for m in range(0, 60, 5)
             if (host, m) not in {("a", 25), ("a", 30), ("b", 30), ("b", 25)}]
    data = points(spark, *beats, ("d", -12.5, "disk_status", float("nan"), "/x"))
    found = incidents.rack_outages(data, racks, settings, at(-50), TEN)
    # a and b beat at -35 and again at -20: both are silent from -25 to -20.
    assert rows(found) == [
        ("dc1", "r1", 2, 2, at(-25), 5.0), ("dc1", "r2", 1, 1, at(-25), 5.0),
        (None, None, 2, 1, at(-50), 50.0)]
    quiet = incidents.rack_outages(data, racks.where("host = 'c'"), settings, at(-50), TEN)
    assert rows(quiet) == [(None, None, 1, 0, None, 0.0)]


def test_late_records_hide_and_raise_findings(spark):
    def record(offset, arrives, host, time, item, value, tag="|/x"):
        stamp = at(time).strftime("%Y%m%d%H%M%S")
        return 0, offset, at(arrives), f"host-health|{host}|{stamp}|{item}|{value}{tag}"

    data = spark.createDataFrame([
        record(1, -1, "a", -1, "disk_status", 0), record(2, 3, "a", -1, "disk_status", 1),
        record(3, -2, "b", -2, "disk_status", 1), record(4, 3, "b", -2, "disk_status", 0),
        record(5, 5, "c", -5, "disk_status", 0),      # all that c sent came too late
        record(6, -3, "d", -3, "disk_status", 1), record(7, 4, "d", -4, "disk_status", 1),
        record(8, 5, "x", -5, "disk_status", 0),      # not listed
        record(5, 5, "c", -5, "disk_status", 0),
    ], METRIC_LINES)
    find = lambda lines: rows(misjudged.misjudged_findings(
        lines, "host-health", hosts(spark, "a", "b", "c", "c", "e"), [ABSENT, DISK], TEN, TEN,
        timedelta(minutes=10)))
    assert find(data) == [
        (TEN, "check_server", "c", None, None, "false_alarm"),
        (TEN, "disk", "a", 1.0, "/x", "missed"),
        (TEN, "disk", "b", 1.0, "/x", "false_alarm")]
    assert find(data.where(F.col("ingest_time") <= F.lit(TEN))) == []


def test_misjudged_findings_read_each_record_once(spark):
    read = spark.sparkContext.accumulator(0)

    def line(offset, arrives, host, item, value):
        stamp = at(-1).strftime("%Y%m%d%H%M%S")
        return 0, offset, at(arrives), f"host-health|{host}|{stamp}|{item}|{value}|/x"

    def counted(row):
        read.add(1)
        return row

    # The host is silent unless it has points of both items.
    beats = Rule("BEATS", "check_server", "zombie_cnt", None, 10)
    some = [line(1, 0, "a", "disk_status", 0), line(2, 4, "a", "zombie_cnt", 0),
            line(3, 4, "b", "disk_status", 0), line(4, 0, "c", "disk_status", 1),
            line(5, 0, "c", "zombie_cnt", 1), line(5, 0, "c", "zombie_cnt", 1),
            (0, 6, at(0), ""), (0, 7, at(0), "host-health||20240506095900|disk_status|1|/x")]
    data = spark.createDataFrame(spark.sparkContext.parallelize(some).map(counted), METRIC_LINES)
    assert rows(misjudged.misjudged_findings(
        data, "host-health", hosts(spark, "a", "b", "c", None), [ABSENT, DISK, beats], TEN, TEN,
        timedelta(minutes=10))) == [(TEN, "check_server", "a", None, None, "false_alarm")]
    assert read.value == len(some)


def test_tasks_get_no_more_rows_in_larger_tables(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    data = points(spark, *((f"h{m % 7}", -m, "disk_status", m % 2.0, "/x") for m in range(11, 400)))
    assert tables.dealt(data, 389, "host", "time").rdd.getNumPartitions() == 39
    assert tables.dealt(data, 80, "host") is data
    many = incidents.silence_warnings(data, hosts(spark, "h1", "h2"), [DISK], TEN)
    assert "hashpartitioning(host" in many._jdf.queryExecution().toString()
    assert ", 39)" in many._jdf.queryExecution().toString()
    monkeypatch.undo()
    assert rows(many) == rows(incidents.silence_warnings(
        data, hosts(spark, "h1", "h2"), [DISK], TEN))
