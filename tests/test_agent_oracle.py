"""Raw-observation jobs against their reference SQL on the sample tables."""

import pytest

from fleetlens.plans import agent
from tests.compare import assert_same, data_dir, duck

CASES = [
    ("mount_metrics", agent.mount_metrics_job, agent.MOUNT_METRICS_SQL),
    ("zombie_counts", agent.zombie_counts_job, agent.ZOMBIE_COUNTS_SQL),
    ("new_log_lines", agent.new_log_lines_job, agent.NEW_LOG_LINES_SQL),
    ("advance_log_offsets", agent.advance_log_offsets_job, agent.ADVANCE_LOG_OFFSETS_SQL),
    ("memory_error_counts", agent.memory_error_counts_job, agent.MEMORY_ERROR_COUNTS_SQL),
    ("fleet_metrics", agent.fleet_metrics_job, agent.FLEET_METRICS_SQL),
    ("collection_cycle", agent.collection_cycle_job, agent.COLLECTION_CYCLE_SQL),
    ("agent_line_export", agent.agent_line_export_job, agent.AGENT_LINE_EXPORT_SQL),
    ("excluded_mounts", agent.excluded_mounts_job, agent.EXCLUDED_MOUNTS_SQL),
    ("mount_value_rejects", agent.mount_value_rejects_job, agent.MOUNT_VALUE_REJECTS_SQL),
    ("mount_catalog", agent.mount_catalog_job, agent.MOUNT_CATALOG_SQL),
    ("faulty_mounts_now", agent.faulty_mounts_now_job, agent.FAULTY_MOUNTS_NOW_SQL),
    ("stale_log_cursors", agent.stale_log_cursors_job, agent.STALE_LOG_CURSORS_SQL),
    ("log_rotations", agent.log_rotations_job, agent.LOG_ROTATIONS_SQL),
    ("collection_run_gaps", agent.collection_run_gaps_job, agent.COLLECTION_RUN_GAPS_SQL),
    ("duplicate_agent_runs", agent.duplicate_agent_runs_job, agent.DUPLICATE_AGENT_RUNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), duck(base), sql)
