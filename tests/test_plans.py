"""Physical-plan properties: pushdown, pruning, broadcast of the fixed lookup, no Python per row."""

import datetime as dt
import tempfile

import pytest

from ordermart import jobs
from ordermart.sources import raw_zone
from ordermart.sources.tables import read_table
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_filter_prunes_raw_partitions(spark):
    root = tempfile.mkdtemp()
    orders = read_table(spark, data_dir("sf0.001"), "sales_order").limit(200)
    raw_zone.land_batches(orders, root, "sales_order")
    df = raw_zone.read_raw(spark, root, "sales_order").where("batch_id <= '20240901T000500000000'")
    assert "PartitionFilters: [isnotnull(batch_id" in plan_of(df)


def test_currency_names_are_broadcast(spark):
    assert "BroadcastHashJoin" in plan_of(jobs.dim_currency(spark, data_dir("sf0.001")))


def test_snapshot_filter_reaches_the_scan(spark):
    df = jobs.source_snapshot_as_of(spark, data_dir("sf0.001"), dt.datetime(2024, 9, 20))
    assert "PushedFilters: [IsNotNull(batch_ts), LessThanOrEqual(batch_ts" in plan_of(df)


REPORTS = ["sales_value_by_currency_month", "sales_by_department", "sales_by_counterparty_country",
           "units_by_delivery_city", "top_designs_by_units", "top_counterparties_by_value",
           "orders_by_department_at_order_time", "late_landed_rows", "errors_per_run",
           "stage_run_sessions", "alarm_episodes", "dim_staff", "dim_counterparty",
           "extract_window_gaps", "orphan_fact_keys", "approx_unit_price_quantiles"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_runs_per_row(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in plan


def test_top_counterparties_limits_each_currency_before_the_shuffle(spark):
    plan = plan_of(jobs.top_counterparties_by_value(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
