"""Every deterministic job against an independent DuckDB statement of its result."""

import pytest

from feedlens.plans import approx, steps

from .compare import rows_equal
from .conftest import duck_for


STEP_CASES = {
    "scan_events": (steps.scan_events_job, steps.SCAN_EVENTS_SQL),
    "project_columns": (steps.project_columns_job, steps.PROJECT_COLUMNS_SQL),
    "filter_date_range": (steps.filter_date_range_job, steps.FILTER_DATE_RANGE_SQL),
    "filter_arms": (steps.filter_arms_job, steps.FILTER_ARMS_SQL),
    "count_actions": (steps.count_actions_job, steps.COUNT_ACTIONS_SQL),
    "split_arm": (steps.split_arm_job, steps.SPLIT_ARM_SQL),
    "arm_sizes": (steps.arm_sizes_job, steps.ARM_SIZES_SQL),
    "count_non_null": (steps.count_non_null_job, steps.COUNT_NON_NULL_SQL),
    "time_slice": (steps.time_slice_job, steps.TIME_SLICE_SQL),
}


@pytest.mark.parametrize("name", sorted(STEP_CASES))
def test_step_matches_duckdb_statement(spark, data_root, name):
    job, sql = STEP_CASES[name]
    path = f"{data_root}/odd"
    got = job(spark, path)
    want = duck_for(path).execute(sql)
    ok, why = rows_equal([tuple(r) for r in got.collect()], want.fetchall())
    assert ok, f"{name}: {why}"
