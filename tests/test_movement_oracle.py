"""Hand-off log profiles and sequences against their expected-result SQL."""

import pytest

from brasa.operators.sql import load
from brasa.plans import case_jobs
from tests.compare import assert_same

NAMES = [
    "movement_log_dedupe", "movement_log_audit", "case_current_flag_anomalies", "case_movement_history",
    "area_handoff_matrix", "area_backlog_current", "user_workload_current", "area_dwell_time",
    "case_watched_reentries", "area_daily_flow", "case_cycle_time", "case_status_transitions",
    "case_path_variants", "arrivals_lenient_collation",
]


@pytest.mark.parametrize("name", NAMES)
def test_against_sql(spark, sf, name):
    assert_same(getattr(case_jobs, name)(spark, sf), load(name), sf)
