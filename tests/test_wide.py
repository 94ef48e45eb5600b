"""Reporting tables against reference SQL and hand-written rows."""

import datetime as dt

import pytest

from ordermart import jobs
from ordermart.plans import wide
from ordermart.session import run_folder
from tests.conftest import assert_same, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_match_their_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(jobs.current_sales_wide(spark, folder).drop("currency_name"), folder, wide.CURRENT_SALES_WIDE_SQL)
    assert_same(jobs.duplicate_counterparties(spark, folder), folder, wide.DUPLICATE_COUNTERPARTIES_SQL)
    assert_same(jobs.staff_sales_at_order_time(spark, folder), folder, wide.STAFF_SALES_AT_ORDER_TIME_SQL)
    assert_same(jobs.extend_dim_date(spark, folder), folder, wide.EXTENDED_CALENDAR_SQL)


def test_a_calendar_is_extended_once(spark):
    path = run_folder(spark, "calendar")
    stored = lambda: spark.read.parquet(path).groupBy("added_on").count().collect()
    for day in (dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2025, 3, 6), dt.date(2025, 3, 6)):
        wide.extend_stored_calendar(spark, path, day)
    # 2020-01-01 to 2039-02-28; then, 5107 days before that end, to 2075-03-06
    assert {r.added_on: r["count"] for r in stored()} == {dt.date(2024, 2, 29): 6999, dt.date(2025, 3, 6): 13155}
