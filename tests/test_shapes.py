"""Row-level shapes against their reference SQL, plus order and plan checks."""

import pytest

from ordermart import jobs
from ordermart.plans import shapes
from tests.conftest import assert_same, data_dir

CASES = [
    ("changed_rows", shapes.CHANGED_ROWS_SQL),
    ("source_table_scan", shapes.SOURCE_TABLE_SCAN_SQL),
    ("encode_for_json", shapes.ENCODE_FOR_JSON_SQL),
    ("split_timestamps", shapes.SPLIT_TIMESTAMPS_SQL),
    ("fact_sales_order", shapes.FACT_SALES_ORDER_SQL),
    ("dim_location", shapes.DIM_LOCATION_SQL),
    ("dim_design", shapes.DIM_DESIGN_SQL),
    ("dim_staff", shapes.DIM_STAFF_SQL),
    ("dim_counterparty", shapes.DIM_COUNTERPARTY_SQL),
    ("dim_currency", shapes.DIM_CURRENCY_SQL),
    ("sort_by_key", shapes.DIM_LOCATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, sql)


def test_sort_by_key_orders_rows_with_null_ids_last(spark):
    rows = [(3, "c"), (None, "n"), (1, "a"), (2, "b"), (1, "a2")]
    df = spark.createDataFrame(rows, "location_id long, city string")
    from ordermart.operators.star import sort_by_key
    ids = [r.location_id for r in sort_by_key(df, "location_id").collect()]
    assert ids == [1, 1, 2, 3, None]


def test_currency_names_ignore_case_but_not_blanks(spark):
    from ordermart.operators.star import dim_currency
    rows = [(1, "GBP"), (2, "usd"), (3, "Eur"), (4, " eur"), (5, "XYZ"), (6, ""), (7, None),
            (8, "JPY"), (9, "CHF"), (10, "AUD")]
    df = spark.createDataFrame(rows, "currency_id long, currency_code string")
    got = {r.currency_id: r.currency_name for r in dim_currency(df).collect()}
    assert got == {1: "Pound Sterling", 2: "US Dollar", 3: "Euro", 4: None, 5: None, 6: None,
                   7: None, 8: "Yen", 9: "Swiss Franc", 10: "Australian Dollar"}


def test_text_stamps_are_parsed_row_by_row(spark):
    from ordermart.functions.stamps import split_timestamps
    rows = [("2024-01-01 14:30:00", "junk"), ("2022-11-03 14:20:52.186", None)]
    df = spark.createDataFrame(rows, "created_at string, last_updated string")
    got = [tuple(r) for r in split_timestamps(df).select(
        "created_date", "created_time", "last_updated_date", "last_updated_time").collect()]
    assert got == [("2024-01-01", "14:30:00.000000", None, None),
                   ("2022-11-03", "14:20:52.186000", None, None)]


def test_change_filter_reaches_the_parquet_scan(spark):
    import datetime as dt
    df = jobs.changed_rows(spark, data_dir("sf0.001"), dt.datetime(2024, 9, 15))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(GreaterThan(created_at" in plan
