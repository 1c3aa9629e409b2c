"""Series analytics and audit jobs against their reference SQL on the sample tables."""

import pytest

from fleetlens.plans import analytics as a
from tests.compare import assert_same, data_dir, duck, duck_rows, spark_rows

CASES = [
    ("latest_series_values", a.latest_series_values_job, a.LATEST_SERIES_VALUES_SQL),
    ("overwrite_conflicts", a.overwrite_conflicts_job, a.OVERWRITE_CONFLICTS_SQL),
    ("heartbeat_gaps", a.heartbeat_gaps_job, a.HEARTBEAT_GAPS_SQL),
    ("breach_episodes", a.breach_episodes_job, a.BREACH_EPISODES_SQL),
    ("flapping_series", a.flapping_series_job, a.FLAPPING_SERIES_SQL),
    ("minute_coverage", a.minute_coverage_job, a.MINUTE_COVERAGE_SQL),
    ("persistent_zombies", a.persistent_zombies_job, a.PERSISTENT_ZOMBIES_SQL),
    ("memory_error_hotspots", a.memory_error_hotspots_job, a.MEMORY_ERROR_HOTSPOTS_SQL),
    ("items_per_minute", a.items_per_minute_job, a.ITEMS_PER_MINUTE_SQL),
    ("usage_rollup", a.usage_rollup_job, a.USAGE_ROLLUP_SQL),
    ("top_full_mounts", a.top_full_mounts_job, a.TOP_FULL_MOUNTS_SQL),
    ("usage_growth", a.usage_growth_job, a.USAGE_GROWTH_SQL),
    ("fs_fill_forecast", a.fs_fill_forecast_job, a.FS_FILL_FORECAST_SQL),
    ("mount_fill_alerts", a.mount_fill_alerts_job, a.MOUNT_FILL_ALERTS_SQL),
    ("usage_anomalies", a.usage_anomalies_job, a.USAGE_ANOMALIES_SQL),
    ("approx_usage_percentiles", a.approx_usage_percentiles_job, a.APPROX_USAGE_PERCENTILES_SQL),
    ("load_inventory", a.load_inventory_job, a.LOAD_INVENTORY_SQL),
    ("host_last_seen", a.host_last_seen_job, a.HOST_LAST_SEEN_SQL),
    ("inventory_reconciliation", a.inventory_reconciliation_job, a.INVENTORY_RECONCILIATION_SQL),
    ("inventory_duplicates", a.inventory_duplicates_job, a.INVENTORY_DUPLICATES_SQL),
    ("host_name_variants", a.host_name_variants_job, a.HOST_NAME_VARIANTS_SQL),
    ("unknown_items", a.unknown_items_job, a.UNKNOWN_ITEMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_reporting_hosts_estimate_within_five_percent(spark, folder):
    base = data_dir(folder)
    got = {r[0]: r[1] for r in spark_rows(a.approx_reporting_hosts_job(spark, base)).elements()}
    want = {r[0]: r[1] for r in duck_rows(duck(base), a.EXACT_REPORTING_HOSTS_SQL).elements()}
    assert got.keys() == want.keys()
    for minute, exact in want.items():
        assert abs(got[minute] - exact) <= 0.05 * exact, (minute, got[minute], exact)
