"""Findings across evaluations against their reference SQL on the sample tables."""

import pytest

from fleetlens.plans import findings as f
from tests.compare import assert_same, data_dir, duck

CASES = [
    ("findings_over_time", f.findings_over_time_job, f.FINDINGS_OVER_TIME_SQL),
    ("new_findings", f.new_findings_job, f.NEW_FINDINGS_SQL),
    ("recovered_findings", f.recovered_findings_job, f.RECOVERED_FINDINGS_SQL),
    ("findings_by_host", f.findings_by_host_job, f.FINDINGS_BY_HOST_SQL),
    ("findings_history_merge", f.findings_history_merge_job, f.FINDINGS_HISTORY_MERGE_SQL),
    ("latest_value_upsert", f.latest_value_upsert_job, f.LATEST_VALUE_UPSERT_SQL),
    ("fleet_findings_rollup", f.fleet_findings_rollup_job, f.FLEET_FINDINGS_ROLLUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), duck(base), sql)
