"""Report and upkeep jobs against their reference SQL on the sample tables."""

import pytest

from fleetlens.plans import reports, upkeep
from tests.compare import assert_same, data_dir, duck

CASES = [
    ("topic_health_report", reports.topic_health_report_job, reports.TOPIC_HEALTH_REPORT_SQL),
    ("site_health_report", reports.site_health_report_job, reports.SITE_HEALTH_REPORT_SQL),
    ("owner_alerts", reports.owner_alerts_job, reports.OWNER_ALERTS_SQL),
    ("threshold_impact", reports.threshold_impact_job, reports.THRESHOLD_IMPACT_SQL),
    ("agent_file_backfill", upkeep.agent_file_backfill_job, upkeep.AGENT_FILE_BACKFILL_SQL),
    ("compact_old_points", upkeep.compact_old_points_job, upkeep.COMPACT_OLD_POINTS_SQL),
    ("memory_module_errors", upkeep.memory_module_errors_job, upkeep.MEMORY_MODULE_ERRORS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), duck(base), sql)
