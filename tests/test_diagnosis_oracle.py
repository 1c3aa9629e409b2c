"""Incidents, outages, log wording and misjudged findings against their reference SQL."""

import pytest

from fleetlens.plans import diagnosis
from tests.compare import assert_same, data_dir, duck

CASES = [
    ("host_incidents", diagnosis.host_incidents_job, diagnosis.HOST_INCIDENTS_SQL),
    ("silence_warnings", diagnosis.silence_warnings_job, diagnosis.SILENCE_WARNINGS_SQL),
    ("rack_outages", diagnosis.rack_outages_job, diagnosis.RACK_OUTAGES_SQL),
    ("log_patterns", diagnosis.log_patterns_job, diagnosis.LOG_PATTERNS_SQL),
    ("misjudged_findings", diagnosis.misjudged_findings_job, diagnosis.MISJUDGED_FINDINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), duck(base), sql)
