"""The audit trail, fact rows tied to dimension versions, and rows deleted at the source."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import change_log, versioned
from ordermart.plans.retirement import RetiringTable
from ordermart.schemas import ADDRESS, COUNTERPARTY, CURRENCY, DEPARTMENT, DESIGN, SALES_ORDER, STAFF
from ordermart.session import run_folder
from tests.conftest import assert_same, data_dir


def at(day):
    return dt.datetime(2024, 9, day)


def currency(key, code, day, updated=None):
    return key, code, None, updated and at(updated), at(day)


def test_trail_holds_each_change_once(spark):
    rows = [currency(1, "GBP", 1), currency(1, "GBP", 2), currency(1, "gbp", 3), currency(1, None, 4),
            currency(1, "old", 5, 1), currency(1, "new", 5, 2), currency(2, None, 2), currency(2, "", 5),
            currency(None, "EUR", 1), currency(None, "USD", 2)]
    expected = [(1, at(3), "GBP", "gbp"), (1, at(4), "gbp", None), (1, at(5), None, "new"), (2, at(5), None, "")]
    landed = spark.createDataFrame(rows, CURRENCY)
    for days in ([6], [2, 3, 4, 6, 6]):  # all at once, and step by step with one step run again
        root = run_folder(spark, "trail")
        for until in days:
            change_log.extend(spark, root, "currency", landed.where(F.col("batch_ts") < F.lit(str(at(until))).cast("timestamp_ntz")))
        found = change_log.changes(spark, root, "currency").drop("table_name", "column_name").collect()
        assert sorted(map(tuple, found), key=lambda r: r[:2]) == expected


def test_rows_are_dealt_out_by_key_once(spark):
    landed = spark.createDataFrame([currency(1, "GBP", 1), currency(1, "gbp", 2)], CURRENCY)
    plan = change_log.changed_states("currency", landed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_version_times_follow_both_rows_of_a_dimension(spark):
    order = lambda key, staff, day: (key, None, None, None, staff, 1, None, None, None, None, None, None, at(day))
    tables = {
        "sales_order": spark.createDataFrame([order(1, 1, 1), order(2, 1, 2), order(2, 1, 2), order(3, 1, 4), order(4, 1, 6),
                                              order(5, 9, 6), order(6, None, 6)], SALES_ORDER),
        "staff": spark.createDataFrame([(1, "A", "B", 7, None, None, None, at(2)), (1, "A", "C", 8, None, None, None, at(5))], STAFF),
        "department": spark.createDataFrame([(7, "first", None, None, None, None, at(3)), (7, "second", None, None, None, None, at(4)),
                                             (7, "unseen", None, None, None, None, at(6))], DEPARTMENT),
        "counterparty": spark.createDataFrame([(1, "C", 5, None, None, None, None, at(1))], COUNTERPARTY),
        "address": spark.createDataFrame([], ADDRESS), "design": spark.createDataFrame([], DESIGN),
        "currency": spark.createDataFrame([], CURRENCY)}
    root = run_folder(spark, "versioned")
    versioned.store_versioned_star(spark, tables, root)
    fact, staff = (spark.read.parquet(f"{root}/{t}") for t in ("fact_sales_order", "dim_staff"))
    joined = fact.join(staff, (F.col("sales_staff_id") == F.col("staff_id")) & (F.col("staff_version") == F.col("version")), "left")
    found = sorted((r.sales_order_id, r.staff_version, r.last_name, r.department_name) for r in joined.collect())
    assert found == [(1, None, None, None), (2, at(2), "B", None), (2, at(2), "B", None), (3, at(4), "B", "second"),
                     (4, at(5), "C", None), (5, None, None, None), (6, None, None, None)]
    assert {r.counterparty_version for r in fact.collect()} == {at(1)}


def test_keys_leave_and_return_with_the_list_of_the_source(spark):
    table = RetiringTable(spark, run_folder(spark, "retiring"), "currency_id", CURRENCY)
    table.merge(spark.createDataFrame([currency(1, "GBP", 1), currency(1, "GBP", 2), currency(2, "USD", 1), currency(3, "EUR", 1)], CURRENCY), 0)
    current = lambda: sorted(r.currency_id for r in table.read().collect())
    keys = lambda *found: spark.createDataFrame([(k,) for k in found], "currency_id long")
    assert current() == [1, 2, 3]
    for _ in range(2):
        table.retire(keys(3, 4))
        assert current() == [3]
        assert sorted(map(tuple, table.retired().collect())) == [(1, at(2)), (2, at(1))]
    table.merge(spark.createDataFrame([currency(2, "USD", 3)], CURRENCY), 1)  # created anew
    assert current() == [2, 3]
    table.retire(keys(1, 2))
    assert current() == [1, 2]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [("field_change_log", change_log.FIELD_CHANGES_SQL), ("versioned_star", versioned.FACT_VERSIONS_SQL)])
def test_matches_sql(spark, job, sql, scale):
    assert_same(getattr(jobs, job)(spark, data_dir(scale)), data_dir(scale), sql)
