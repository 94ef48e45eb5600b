"""Data-quality checks and extraction-run reports against their reference SQL."""

import pytest

from ordermart import jobs
from ordermart.plans import approx, quality, runs
from tests.conftest import assert_same, data_dir

CASES = [
    ("batch_row_counts", quality.BATCH_ROW_COUNTS_SQL),
    ("null_stamp_rows", quality.NULL_STAMP_ROWS_SQL),
    ("duplicate_landed_rows", quality.DUPLICATE_LANDED_ROWS_SQL),
    ("invalid_currency_codes", quality.INVALID_CURRENCY_CODES_SQL),
    ("orphan_fact_keys", quality.ORPHAN_FACT_KEYS_SQL),
    ("dimension_orphans", quality.DIMENSION_ORPHANS_SQL),
    ("calendar_coverage_check", quality.CALENDAR_COVERAGE_CHECK_SQL),
    ("batch_completeness_check", runs.BATCH_COMPLETENESS_CHECK_SQL),
    ("run_durations", runs.RUN_DURATIONS_SQL),
    ("errors_per_run", runs.ERRORS_PER_RUN_SQL),
    ("extract_window_gaps", runs.EXTRACT_WINDOW_GAPS_SQL),
    ("extraction_latency_by_day", runs.EXTRACTION_LATENCY_BY_DAY_SQL),
    ("late_landed_rows", runs.LATE_LANDED_ROWS_SQL),
    ("approx_heavy_hitter_designs", approx.APPROX_HEAVY_HITTER_DESIGNS_SQL),
]


def test_orphans_are_counted_without_joining_order_rows(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the dimensions were large
    try:
        plan = jobs.orphan_fact_keys(spark, small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "LeftAnti" not in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, sql)
