"""Health check jobs against their reference SQL on the sample tables."""

import pytest

from fleetlens.plans import checks
from tests.compare import assert_same, data_dir, duck

CASES = [
    ("dedupe_points", checks.dedupe_points_job, checks.DEDUPE_POINTS_SQL),
    ("heartbeats", checks.heartbeats_job, checks.HEARTBEATS_SQL),
    ("silent_hosts", checks.silent_hosts_job, checks.SILENT_HOSTS_SQL),
    ("disk_faults", checks.disk_faults_job, checks.DISK_FAULTS_SQL),
    ("fs_usage_breaches", checks.fs_usage_breaches_job, checks.FS_USAGE_BREACHES_SQL),
    ("inode_usage_breaches", checks.inode_usage_breaches_job, checks.INODE_USAGE_BREACHES_SQL),
    ("memory_error_breaches", checks.memory_error_breaches_job,
     checks.MEMORY_ERROR_BREACHES_SQL),
    ("zombie_breaches", checks.zombie_breaches_job, checks.ZOMBIE_BREACHES_SQL),
    ("enabled_rules", checks.enabled_rules_job, checks.ENABLED_RULES_SQL),
    ("health_summary", checks.health_summary_job, checks.HEALTH_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), duck(base), sql)
