"""Report and upkeep operators on rows worked out by hand."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetlens.functions.columns import utc
from fleetlens.operators import (alerts, checks, impact,
                                 ranges)
from fleetlens.plans.reports import single_writes
from fleetlens.schemas import (AGENT_FILE_LINES, AGENT_SETTINGS, CHECK_RULES, COLLECTION_RUNS,
                               FINDINGS, LOG_LINES, LOG_OFFSETS, METRIC_POINTS, MOUNT_SNAPSHOTS,
                               PROCESS_SNAPSHOTS)
from fleetlens.sources.inventory import host_owners, load_inventory
from fleetlens.sources.rules import DEFAULT_RULES
from fleetlens.sources.tables import stream_table
from fleetlens.sources.topic import line_files
from fleetlens.streaming import ingest
from fleetlens.streaming.breaches import WindowBreaches
from fleetlens.streaming.runner import finish

TEN = utc("2024-05-06 10:00:00")


def at(minutes):
    return TEN + timedelta(minutes=minutes)


def rows(df, *columns):
    found = [tuple(x.astimezone(timezone.utc) if isinstance(x, datetime) else x for x in r)
             for r in (df.select(*columns) if columns else df).collect()]
    return sorted(found, key=repr)


def points(spark, *some):
    return spark.createDataFrame(list(some), METRIC_POINTS)


@pytest.fixture
def stop_at(monkeypatch):
    """Make the n-th table that is written from now on fail, as if the job was stopped."""
    def stop(n):
        left, write = [n], DataFrameWriter.parquet

        def parquet(self, path, *args, **kwargs):
            left[0] -= 1
            if left[0] == 0:
                raise InterruptedError(path)
            return write(self, path, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return stop


def test_numbers_have_no_gaps_and_sums_start_anew(spark):
    data = spark.range(0, 1000, 1, 7).select((F.col("id") * 37 % 500).alias("x"),
                                             (F.col("id") % 3).cast("string").alias("g"))
    numbers = ranges.numbered(data, [F.col("x")], "n").orderBy("n").collect()
    assert [r.n for r in numbers] == list(range(1, 1001))
    assert [r.x for r in numbers] == sorted(r.x for r in numbers)
    sums = ranges.running_totals(data.groupBy("g", "x").agg(F.count("*").alias("n")),
                                 [F.col("g"), F.col("x")], ["n"], ["g"]).collect()
    all_rows = data.collect()
    for r in sums[::40]:
        assert r.n == sum(d.g == r.g and d.x <= r.x for d in all_rows)
    assert ranges.numbered(data.limit(0), [F.col("x")], "n").count() == 0


def test_report_numbers_follow_checks_and_keys(spark):
    found = spark.createDataFrame([
        ("zzz", "a", None, None, None, None), ("disk", "b", at(0), 1.0, "/x", None),
        ("disk", "a", at(0), 1.0, "/x", None), ("check_server", "c", None, None, None, None),
        ("abc", "a", None, None, None, None), ("disk", "a", at(-1), 1.0, None, None),
    ], FINDINGS)
    report = checks.numbered_report(found, DEFAULT_RULES).orderBy("position")
    assert [(r.position, r.subject, r.host) for r in report.collect()] == [
        (1, "check_server", "c"), (2, "disk", "a"), (3, "disk", "a"), (4, "disk", "b"),
        (5, "abc", "a"), (6, "zzz", "a")]


def test_equal_writes_go_to_the_highest_partition(spark):
    both = spark.createDataFrame(
        [(0, 7, "a", at(0), "fs_usage", 0.9, "/"), (2, 7, "a", at(0), "fs_usage", 0.1, "/"),
         (1, 7, "a", at(0), "fs_usage", 0.5, "/")],
        "topic_partition int, seq long, host string, time timestamp, item string, "
        "item_value double, item_tag string")
    assert rows(single_writes(both, "topic_partition"), "item_value") == [(0.1,)]


def test_owners_are_told_once(spark, tmp_path, stop_at):
    inventory = spark.createDataFrame(
        [("f", i, t) for i, t in enumerate(
            ["hostname,owner", "a, Kim ", "a,Lee", "a,Kim", "b,", "c,\"Lee, Ann\"", "c,lee"])],
        "file string, line_no long, text string")
    owners = host_owners(inventory)
    assert rows(owners) == [("a", "Kim"), ("a", "Lee"), ("c", "Lee, Ann"), ("c", "lee")]
    new = spark.createDataFrame([
        ("disk", "a", at(-2), 1.0, "/", None), ("disk", "a", at(-1), 1.0, "/x", None),
        ("disk", "b", at(0), 2.0, "/", None), ("check_server", "z", None, None, None, None)], FINDINGS)
    sent = alerts.owner_alerts(new, owners)
    want = [("Kim", "disk", 2, 1, 1.0, at(-1)), ("Lee", "disk", 2, 1, 1.0, at(-1)),
            (None, "check_server", 1, 1, None, None), (None, "disk", 1, 1, 2.0, at(0))]
    assert rows(sent) == want
    path = str(tmp_path)
    stop_at(2)
    with pytest.raises(InterruptedError):
        alerts.notify(spark, path, sent, TEN)
    stop_at(100)
    assert alerts.notify(spark, path, sent, TEN)
    assert not alerts.notify(spark, path, sent, TEN)
    assert alerts.notify(spark, path, sent.limit(0), at(10))
    assert rows(alerts.notifications(spark, path).drop("as_of")) == want


def test_flagged_hosts_at_each_threshold(spark):
    some = points(spark, (1, "a", at(0), "fs_usage", 0.5, "/"), (2, "a", at(0), "fs_usage", 0.9, "/"),
                  (3, "a", at(-1), "fs_usage", 0.7, "/x"), (4, "b", at(0), "fs_usage", 0.7, "/"),
                  (5, "b", at(0), "fs_usage", 1.0, None), (6, "c", at(0), "zombie_cnt", 0.0, None))
    rules = spark.createDataFrame(
        [("FS", "fs", "fs_usage", 0.8, 10, True, True, "use"),
         ("ALL", "fs", "fs_usage", 0.8, 10, False, True, "use"),
         ("Z", "z", "zombie_cnt", 0.0, 10, False, False, "use"),
         ("NONE", "n", "unknown", 0.0, 10, False, False, "use"),
         ("S", "s", "fs_usage", None, 10, False, False, "use")], CHECK_RULES)
    assert rows(impact.threshold_impact(some, rules)) == sorted([
        ("FS", 0.9, 1, 1), ("FS", 0.7, 2, 3), ("ALL", 1.0, 1, 1), ("ALL", 0.9, 2, 2),
        ("ALL", 0.7, 2, 4), ("Z", 0.0, 1, 1)], key=repr)


def test_long_inventory_fields(spark):
    owner = 'x""y,' * 20_000
    lines = spark.createDataFrame([("f", 1, "owner,hostname"), ("f", 2, f'"{owner}",web1'),
                                   ("f", 3, '"open quote,web2')],
                                  "file string, line_no long, text string")
    assert rows(load_inventory(lines), "hostname") == [("web1",), ("web2",)]


def test_later_files_have_later_offsets(spark, tmp_path):
    for name, when, text in (("b", 100, "1\n2\n"), ("a", 200, "3\n4\n"), ("c", 200, "5\n")):
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (when, when))
    found = line_files(spark, str(tmp_path)).orderBy("topic_offset").collect()
    assert [r.value for r in found] == ["1", "2", "3", "4", "5"]


def test_ranges_of_offsets(spark, monkeypatch):
    monkeypatch.setattr(ingest, "OFFSETS_TOGETHER", 4)
    records = spark.createDataFrame([(p, s) for p in (0, 1) for s in (0, 1, 2, 3, 4, 5, 9, 10, 1)],
                                    "topic_partition int, seq long")
    seen = spark.createDataFrame([(0, 6, 8), (1, 20, 30), (2, 1, 1)], ingest.SEEN)
    assert rows(ingest.merged_ranges(ingest.offset_ranges(records).union(seen))) == [
        (0, 0, 10), (1, 0, 5), (1, 20, 30), (1, 9, 10), (2, 1, 1)]


def test_windows_are_evaluated_once_final_and_corrected_later(spark, tmp_path):
    rule = [r for r in DEFAULT_RULES if r.subject == "fs_usage"]

    def arrive(number, *minutes):
        path = f"{tmp_path}/in"
        points(spark, *[(number * 100 + i, f"h{m}", at(m), "fs_usage", 0.9, "/")
                        for i, m in enumerate(minutes)]).coalesce(1).write.mode("append").parquet(path)
        job = WindowBreaches(rule, at(0), at(40), timedelta(minutes=10), f"{tmp_path}/out",
                             timedelta(minutes=15))
        finish(job.start_query(stream_table(spark, path, "metric_points"), f"{tmp_path}/ck"))
        return job

    assert arrive(0, -5, 14).evaluations(spark).count() == 0
    job = arrive(1, 26, -7)  # 26 minutes past, 15 of them for late points: up to 11
    assert rows(job.evaluations(spark), "as_of", "correction") == [(at(0), False), (at(10), False)]
    assert rows(job.emitted(spark), "as_of", "host") == [(at(0), "h-5"), (at(0), "h-7")]
    job = arrive(2, 7, 12)
    assert rows(job.evaluations(spark).where("correction"), "as_of") == [(at(10),)]
    assert rows(job.emitted(spark), "as_of", "host") == [
        (at(0), "h-5"), (at(0), "h-7"), (at(10), "h7")]
    assert rows(job.results(spark), "as_of", "host") == [
        (at(0), "h-5"), (at(0), "h-7"), (at(10), "h7"), (at(20), "h12"), (at(20), "h14"),
        (at(30), "h26")]
