"""Snapshots, histories and stage-log monitoring against their reference SQL."""

import pytest

from ordermart import jobs
from ordermart.plans import history, monitoring
from tests.conftest import assert_same

CASES = [
    ("source_snapshot_as_of", history.SOURCE_SNAPSHOT_AS_OF_SQL),
    ("dim_staff_current", history.DIM_STAFF_CURRENT_SQL),
    ("dim_counterparty_current", history.DIM_COUNTERPARTY_CURRENT_SQL),
    ("staff_department_history", history.STAFF_DEPARTMENT_HISTORY_SQL),
    ("counterparty_address_history", history.COUNTERPARTY_ADDRESS_HISTORY_SQL),
    ("order_version_history", history.ORDER_VERSION_HISTORY_SQL),
    ("orders_by_department_at_order_time", history.ORDERS_BY_DEPARTMENT_AT_ORDER_TIME_SQL),
    ("error_log_filter", monitoring.ERROR_LOG_FILTER_SQL),
    ("error_alarms", monitoring.ERROR_ALARMS_SQL),
    ("alarm_episodes", monitoring.ALARM_EPISODES_SQL),
    ("error_counts_by_stage_day", monitoring.ERROR_COUNTS_BY_STAGE_DAY_SQL),
    ("top_error_messages", monitoring.TOP_ERROR_MESSAGES_SQL),
    ("stage_run_sessions", monitoring.STAGE_RUN_SESSIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, scale):
    from tests.conftest import data_dir
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, sql)
