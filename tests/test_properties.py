"""Properties: idempotence, round trips, stream restarts, order independence, plans."""

import os
import shutil
import tempfile
from datetime import timedelta

import duckdb
from pyspark.sql import functions as F

from fleetlens.functions.columns import utc
from fleetlens.operators import history, ingest, points, upsert
from fleetlens.operators.replay import findings_over_time
from fleetlens.plans import agent, checks as check_jobs
from fleetlens.sources import tables
from fleetlens.sources.rules import DEFAULT_RULES
from fleetlens.sources.tables import read_table, stream_table
from fleetlens.sources.topic import from_kafka_rows
from fleetlens.streaming import ingest as stream_ingest
from fleetlens.streaming.breaches import WindowBreaches
from fleetlens.streaming.runner import finish
from tests.compare import data_dir, same_rows, spark_rows

ODD = "odd"


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"fleetlens-test-{prefix}-")


def _split_table(folder, name, key, parts, dest):
    """Write a table as several Parquet files ordered by ``key`` (test input only)."""
    src = os.path.join(data_dir(folder), f"{name}.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    n = con.execute(f"SELECT count(*) FROM '{src}'").fetchall()[0][0]
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        con.execute(f"COPY (SELECT * FROM '{src}' ORDER BY {key} LIMIT {n // parts + 1} "
                    f"OFFSET {i * (n // parts + 1)}) TO '{path}' (FORMAT parquet)")
        paths.append(path)
    return paths


def test_dedupe_is_idempotent(spark):
    pts = read_table(spark, data_dir(ODD), "metric_points")
    once = points.dedupe_points(pts)
    assert same_rows(spark_rows(once), spark_rows(points.dedupe_points(once)))


def test_stream_ingest_keeps_late_records_over_a_restart(spark):
    src, staged, root = _fresh("topic"), _fresh("staged"), _fresh("ingest")
    # One partition arrives after all others, and the first file is delivered again.
    parts = _split_table("sf0.001", "metric_lines", "topic_partition = 0, ingest_time, topic_partition, topic_offset", 3, staged)

    def arrive(path, name):
        shutil.copy(path, os.path.join(src, name))
        lines = stream_table(spark, src, "metric_lines")
        finish(stream_ingest.store_records(stream_ingest.ingest_stream(lines, "host-health"),
                                           f"{root}/points", f"{root}/ck"))

    for i, path in enumerate([*parts, parts[0]]):
        arrive(path, f"{i}.parquet")
    got = spark.read.parquet(f"{root}/points").select(
        "topic_partition", "seq", "host", "time", "item", "item_value", "item_tag")
    want = ingest.ingest_metric_lines(read_table(spark, data_dir("sf0.001"), "metric_lines"),
                                      "host-health")
    assert same_rows(spark_rows(got), spark_rows(want))


def test_stream_breaches_count_late_points_after_a_restart(spark):
    base, src, root = data_dir("sf0.001"), _fresh("points"), _fresh("breaches")
    # Every third point comes late, in a second run.
    staged = _split_table("sf0.001", "metric_points", "seq % 3 = 0, seq", 2, _fresh("staged"))
    rules = [r for r in DEFAULT_RULES if not r.is_absence]
    start, end = utc("2024-05-06 09:10:00"), utc("2024-05-06 10:00:00")
    for i, path in enumerate(staged):
        shutil.copy(path, os.path.join(src, f"{i}.parquet"))
        job = WindowBreaches(rules, start, end, timedelta(minutes=10), root)
        finish(job.start_query(stream_table(spark, src, "metric_points"), f"{root}/ck"))
        assert job.emitted(spark).count() > 0
    want = findings_over_time(read_table(spark, base, "metric_points"),
                              spark.createDataFrame([], "hostname STRING"), rules, start, end,
                              timedelta(minutes=10))
    assert same_rows(spark_rows(job.results(spark)), spark_rows(want))
    none = WindowBreaches([], start, end, timedelta(minutes=10), _fresh("none"))
    finish(none.start_query(stream_table(spark, src, "metric_points"), _fresh("ck")))
    assert none.results(spark).count() == 0


def test_inventory_line_may_start_with_an_empty_field(spark):
    from fleetlens.sources.inventory import load_inventory
    lines = spark.createDataFrame([("f", 1, "role,hostname"), ("f", 2, ",nas1"), ("f", 3, '"a,b",x')],
                                  "file STRING, line_no BIGINT, text STRING")
    assert {r.hostname for r in load_inventory(lines).collect()} == {"nas1", "x"}


def test_rules_with_an_empty_lookback(spark):
    from fleetlens.sources.rules import collect_rules
    rules = spark.createDataFrame(
        [("a", "check_server", "disk_status", None, 0, False, False),
         ("b", "disk", "disk_status", 1.0, 0, True, False)],
        "section STRING, subject STRING, item STRING, threshold DOUBLE, lookback_minutes INT, "
        "by_tag BOOLEAN, as_percent BOOLEAN")
    assert [r.section for r in collect_rules(rules)] == ["a"]


def test_health_summary_without_rules_replaces_earlier_findings(spark):
    folder = _fresh("rules")
    for name in ("metric_points", "inventory_lines", "check_rules"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), folder)
        os.chmod(os.path.join(folder, f"{name}.parquet"), 0o644)
    assert check_jobs.health_summary_job(spark, folder).count() > 0
    duckdb.sql(f"COPY (SELECT * REPLACE ('off' AS use_yn) FROM '{folder}/check_rules.parquet') "
               f"TO '{folder}/rules.new' (FORMAT parquet)")
    os.replace(f"{folder}/rules.new", f"{folder}/check_rules.parquet")
    assert check_jobs.health_summary_job(spark, folder).count() == 0


def test_current_values_ignore_older_points(spark):
    pts = read_table(spark, data_dir(ODD), "metric_points")
    by_seq = F.col("seq") % 2 == 0
    want = spark_rows(upsert.batch_current_values(pts))
    for order in ([by_seq, ~by_seq], [~by_seq, by_seq]):
        path = _fresh("current")
        for part in order:
            upsert.merge_current_values(spark, path, pts.where(part))
        assert same_rows(spark_rows(upsert.read_current_values(spark, path)), want)


def test_a_merge_rewrites_only_the_parts_it_touches(spark):
    pts = read_table(spark, data_dir(ODD), "metric_points").where("isnotnull(host)")
    path = _fresh("parts")
    upsert.merge_current_values(spark, path, pts)
    before = set(upsert.read_current_values(spark, path).inputFiles())
    one = upsert.read_current_values(spark, path).first()
    upsert.merge_current_values(spark, path, pts.where(
        (F.col("host") == one.host) & (F.col("item") == one["item"])
        & F.col("item_tag").eqNullSafe(F.lit(one.item_tag))))
    after = set(upsert.read_current_values(spark, path).inputFiles())
    parts = lambda files: {f.split("/part=")[1].split("/")[0] for f in files}
    assert len(parts(after - before)) == 1 and parts(after) == parts(before)


def test_an_evaluation_counts_once_in_the_history(spark):
    # Made-up findings of two evaluations; the second is recorded again after a stop.
    at = lambda minute: utc(f"2024-01-01 00:{minute}:00")
    rows = [(at(10), "disk", "h", 1.0, "/", at("09")), (at(20), "disk", "h", 1.0, "/", at(19)),
            (at(20), "zombie_cnt", "h", None, None, at(18))]
    findings = spark.createDataFrame(rows, "as_of TIMESTAMP, subject STRING, host STRING, "
                                           "item_value DOUBLE, item_tag STRING, time TIMESTAMP")
    path = _fresh("history")
    for minute in (10, 20, 20):
        history.record_findings(spark, path, findings.where(F.col("as_of") == F.lit(at(minute))))
    assert {(r.subject, r.times_seen) for r in history.read_history(spark, path).collect()} == {
        ("disk", 2), ("zombie_cnt", 1)}


def test_kafka_rows_project_to_topic_records(spark):
    kafka = spark.createDataFrame(
        [(b"k", bytearray(b"host-health|h|20240506090000|zombie_cnt|1"), "metrics", 3, 42)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT",
    ).withColumn("timestamp", F.lit("2024-05-06 09:00:05").cast("timestamp"))
    got = ingest.ingest_metric_lines(from_kafka_rows(kafka), "host-health").collect()
    assert [(r["topic_partition"], r["seq"], r["host"], r["item_value"]) for r in got] == [
        (3, 42, "h", 1.0)]


def test_summary_plan_prunes_scan_and_stays_in_the_jvm(spark):
    plan = check_jobs.health_summary_frame(spark, data_dir("sf0.001"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(time," in text
    assert "In(item," in text or "EqualTo(item," in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_results_do_not_depend_on_partitioning(spark):
    pts = read_table(spark, data_dir(ODD), "metric_points")
    a = points.latest_series_values(pts, check_jobs.AS_OF)
    b = points.latest_series_values(pts.repartition(7, "seq"), check_jobs.AS_OF)
    assert same_rows(spark_rows(a), spark_rows(b))


def test_exported_lines_are_dealt_to_enough_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    time = utc("2024-05-06 09:30:05")
    rows = {"mount_snapshots": [(f"h{i}", time, "/x", "xfs", "5%", "6%", True, "rw")
                                for i in range(100)],
            "process_snapshots": [(f"h{i}", time, "<defunct>") for i in range(100)] * 2,
            "collection_runs": [(f"h{i}", time, True) for i in range(100)]}
    for name in [*rows, "log_lines", "log_offsets"]:
        spark.createDataFrame(rows.get(name, []), tables.SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet")
    found = agent.agent_line_export_job(spark, str(tmp_path))
    assert len(found.inputFiles()) > 20
    assert sorted(r.line for r in found.collect()) == sorted(
        f"host-health|h{i}|20240506093000|{rest}" for i in range(100)
        for rest in ["fs_usage|0.05|/x", "inode_usage|0.06|/x", "disk_status|0|/x",
                     "zombie_cnt|2", "memory_ce_cnt|0"])
