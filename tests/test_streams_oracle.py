"""Streaming jobs: the final table equals the reference SQL of the batch job."""

import pytest

from fleetlens.plans import streams as s
from tests.compare import assert_same, data_dir, duck

CASES = [
    ("stream_ingest", s.stream_ingest_job, s.STREAM_INGEST_SQL),
    ("stream_dedupe_upsert", s.stream_dedupe_upsert_job, s.STREAM_DEDUPE_UPSERT_SQL),
    ("stream_mount_metrics", s.stream_mount_metrics_job, s.STREAM_MOUNT_METRICS_SQL),
    ("stream_memory_counts", s.stream_memory_counts_job, s.STREAM_MEMORY_COUNTS_SQL),
    ("stream_window_breaches", s.stream_window_breaches_job, s.STREAM_WINDOW_BREACHES_SQL),
    ("stream_silent_hosts", s.stream_silent_hosts_job, s.STREAM_SILENT_HOSTS_SQL),
    ("stream_health_summary", s.stream_health_summary_job, s.STREAM_HEALTH_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), duck(base), sql)
    # Running again resumes from the checkpoint and leaves the same table.
    assert_same(job(spark, base), duck(base), sql)
