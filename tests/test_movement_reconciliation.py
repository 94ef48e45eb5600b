"""Daily value movements and the comparison of warehouse and source."""

import datetime as dt
from decimal import Decimal

import pytest

from ordermart import jobs
from ordermart.operators.star import fact_sales_order
from ordermart.plans import movement, reconciliation
from ordermart.plans.load import restore_temporal_types
from ordermart.schemas import SALES_ORDER
from tests.conftest import assert_same, data_dir


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 9, day, hour)


def order(key, batch, units, currency=1, updated=None, delivery="2024-10-01"):
    return (key, at(1), updated, 1, 2, 3, units, Decimal("2.50"), currency, delivery, None, 4, batch)


def test_movements_add_up_to_the_closing_value(spark):
    rows = [order(1, at(2, 1), 10), order(1, at(2, 2), 4), order(2, at(2), 2, currency=None),
            order(1, at(3), 6), order(1, at(3), 6),                         # revised, and landed twice
            order(3, at(4), 8, currency=2), order(1, at(4), 6, currency=2),  # a new order, and one that changes currency
            order(4, at(4), None)]                                           # no units, no value
    got = {(r.batch_date.day, r.currency_id): tuple(map(float, r[2:]))
           for r in movement.sales_movement_by_day(spark.createDataFrame(rows, SALES_ORDER)).collect()}
    assert got == {(2, 1): (1, 10, 0, 10), (3, 1): (0, 0, 5, 15), (4, 1): (1, 0, -15, 0),
                   (2, None): (1, 5, 0, 5), (3, None): (0, 0, 0, 5), (4, None): (0, 0, 0, 5),
                   (4, 2): (1, 20, 15, 35)}


def test_missing_and_outdated_orders_are_listed(spark):
    old = [order(1, at(2), 10), order(2, at(2), 5), order(3, at(2), 7, delivery="TBC")]
    new = [order(1, at(3), 11, updated=at(3)), order(2, at(3), 5), order(4, at(3), 1)]
    source = spark.createDataFrame(old + new, SALES_ORDER)
    load = lambda rows: restore_temporal_types(fact_sales_order(spark.createDataFrame(rows, SALES_ORDER)), keep_bad_rows=True)
    got = {tuple(r) for r in reconciliation.warehouse_reconciliation(source, load(old)).selectExpr(
        "sales_order_id", "problem", "array_join(differs, ' ')", "source_batch_ts", "warehouse_batch_ts").collect()}
    assert got == {(1, "outdated", "last_updated_date last_updated_time units_sold", at(3), at(2)),
                   (4, "missing", None, at(3), None)}
    assert reconciliation.warehouse_reconciliation(source, load(old + new)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("sales_movement_by_day", movement.SALES_MOVEMENT_BY_DAY_SQL),
                                      ("warehouse_reconciliation", reconciliation.WAREHOUSE_RECONCILIATION_SQL)])
def test_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, sql)
