"""Hand-built cases for host roles, the findings rollup and mount fill alerts.
Every host, mount and value here is made up for the test."""

from datetime import datetime, timedelta

import pytest

from fleetlens.operators.history import findings_rollup
from fleetlens.operators.trends import mount_fill_alerts
from fleetlens.schemas import TIMED_FINDINGS
from fleetlens.sources.inventory import host_roles

# UTC-naive, as collected timestamps come back in the UTC test session.
T1 = datetime(2024, 1, 1, 0, 10)
T2 = datetime(2024, 1, 1, 0, 20)
NOW = datetime(2024, 5, 6, 10, 0)


def _roles(spark):
    files = {
        "a.csv": ["# hosts", "hostname,role,owner", "web1,web,ops", "web1,api,ops",
                  "db1,,dba", "#gone,web,ops", "cache1,cache # spare"],
        "b.csv": ["role,hostname", "db,db1", "stor,nas1 ", ""],
    }
    rows = [(f, i + 1, text) for f, lines in files.items() for i, text in enumerate(lines)]
    return host_roles(spark.createDataFrame(rows, "file STRING, line_no BIGINT, text STRING"))


def test_host_roles_one_row_per_listed_host(spark):
    got = {(r["hostname"], r["role"]) for r in _roles(spark).collect()}
    # web1 is listed twice (smallest role wins); db1's empty role is ignored;
    # names keep their trailing space; the commented-out host is not listed.
    assert got == {("web1", "api"), ("db1", "db"), ("nas1 ", "stor"), ("cache1", "cache ")}


def test_findings_rollup_counts_rows_and_hosts(spark):
    findings = spark.createDataFrame([
        (T1, "fs_usage", "web1", T1, 0.9, "/a", "90.0%"),
        (T1, "fs_usage", "web1", T1, 0.9, "/b", "90.0%"),
        (T1, "fs_usage", "db1", T1, 0.8, "/", "80.0%"),
        (T1, "zombie_cnt", "stray", T1, 2.0, None, None),
        (T2, "fs_usage", "web1", T2, 0.95, "/a", "95.0%"),
        (T2, "check_server", "nas1 ", T2, None, None, None),
    ], TIMED_FINDINGS)
    got = {tuple(r) for r in findings_rollup(findings, _roles(spark)).collect()}
    assert got == {
        (T1, "api", "fs_usage", 2, 1),
        (T1, "db", "fs_usage", 1, 1),
        (T1, None, "zombie_cnt", 1, 1),
        (T2, "api", "fs_usage", 1, 1),
        (T2, "stor", "check_server", 1, 1),
    }


def _series(host, tag, values, start_seq):
    first = NOW - timedelta(minutes=len(values) - 1)
    return [(start_seq + i, host, first + timedelta(minutes=i), "fs_usage", v, tag)
            for i, v in enumerate(values)]


def test_mount_fill_alerts(spark):
    rows = (
        # Fills 0.01 per minute, reaching 0.71 at 10:00: full in 0.29 / 0.6 hours.
        _series("h1", "/fill", [0.60 + 0.01 * m for m in range(12)], 0)
        # Flat: never full.
        + _series("h1", "/flat", [0.9] * 12, 100)
        # Over 100% and shrinking: already full.
        + _series("h2", "/over", [1.05 - 0.001 * m for m in range(12)], 200)
        # Too slow: full in about 83 hours, beyond the 24-hour horizon.
        + _series("h2", "/slow", [0.5 + 0.0001 * m for m in range(12)], 300)
        # Too few points for a trend.
        + _series("h3", "/short", [0.9, 0.95, 0.99], 400)
        + [
            # Outside the one-hour lookback: must not bend the fit.
            (500, "h1", NOW - timedelta(hours=2), "fs_usage", 0.0, "/fill"),
            # Not a number, and an older write of a point later overwritten.
            (501, "h1", NOW - timedelta(minutes=3), "fs_usage", float("nan"), "/flat"),
            (-1, "h1", NOW, "fs_usage", 0.1, "/fill"),
            # Untagged reading and another item.
            (502, "h1", NOW, "fs_usage", 0.99, None),
            (503, "h1", NOW, "inode_usage", 0.99, "/fill"),
        ]
    )
    points = spark.createDataFrame(
        rows, "seq BIGINT, host STRING, time TIMESTAMP, item STRING, item_value DOUBLE, "
              "item_tag STRING")
    got = {r["item_tag"]: r for r in mount_fill_alerts(points, NOW).collect()}
    assert set(got) == {"/fill", "/over"}
    assert got["/fill"]["item_value"] == pytest.approx(0.29 / 0.6, rel=1e-9)
    assert got["/over"]["item_value"] == 0.0
    assert all(r["subject"] == "fs_fill" and r["time"] == NOW and r["value_text"] is None
               for r in got.values())
    assert got["/fill"]["host"] == "h1"
