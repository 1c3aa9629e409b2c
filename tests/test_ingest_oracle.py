"""Topic ingest and store jobs against their reference SQL on the sample tables."""

import pytest

from fleetlens.plans import ingest
from tests.compare import assert_same, data_dir, duck

CASES = [
    ("ingest_metric_lines", ingest.ingest_metric_lines_job, ingest.INGEST_METRIC_LINES_SQL),
    ("ingest_rejects", ingest.ingest_rejects_job, ingest.INGEST_REJECTS_SQL),
    ("ingest_lag_stats", ingest.ingest_lag_stats_job, ingest.INGEST_LAG_STATS_SQL),
    ("late_points", ingest.late_points_job, ingest.LATE_POINTS_SQL),
    ("duplicate_deliveries", ingest.duplicate_deliveries_job, ingest.DUPLICATE_DELIVERIES_SQL),
    ("heavy_hitter_hosts", ingest.heavy_hitter_hosts_job, ingest.HEAVY_HITTER_HOSTS_SQL),
    ("partition_skew", ingest.partition_skew_job, ingest.PARTITION_SKEW_SQL),
    ("metric_store", ingest.metric_store_job, ingest.METRIC_STORE_SQL),
    ("metric_line_files", ingest.metric_line_files_job, ingest.METRIC_LINE_FILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), duck(base), sql)
