"""Approximate reports and the audit sample, checked against exact answers within their bounds."""

import math

import pytest

from ordermart import jobs
from tests.conftest import data_dir, duck
from ordermart.plans.sqltext import latest_cte

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_counterparties_per_month_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = dict(duck(folder).execute(
        "SELECT CAST(date_trunc('month', created_at) AS DATE), count(DISTINCT counterparty_id) "
        "FROM sales_order WHERE created_at IS NOT NULL GROUP BY 1").fetchall())
    got = {r.month: r.counterparties for r in
           jobs.approx_distinct_counterparties_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_orders_per_day_within_two_percent(spark, scale):
    folder = data_dir(scale)
    exact = {d: (rows, n) for d, rows, n in duck(folder).execute(
        "SELECT CAST(batch_ts AS DATE), count(*), count(DISTINCT sales_order_id) "
        "FROM sales_order GROUP BY 1").fetchall()}
    got = jobs.approx_distinct_orders_per_day(spark, folder).collect()
    assert {r.batch_date for r in got} == set(exact)
    for r in got:
        rows, n = exact[r.batch_date]
        assert r.rows == rows and abs(r.orders - n) <= 0.02 * n


@pytest.mark.parametrize("scale", SCALES)
def test_price_quantiles_within_one_percent_of_rank(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    prices = {}
    for cur, price in con.execute(
            f"WITH {latest_cte('cur', 'sales_order', 'sales_order_id', ties=('currency_id', 'unit_price'))} "
            "SELECT currency_id, unit_price FROM cur WHERE unit_price IS NOT NULL").fetchall():
        prices.setdefault(cur, []).append(price)
    got = jobs.approx_unit_price_quantiles(spark, folder).collect()
    assert {r.currency_id for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.currency_id])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a price of currency {r.currency_id}"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_audit_sample_is_reproducible_and_sized(spark):
    folder = data_dir("sf0.1")
    first = jobs.sample_orders_for_audit(spark, folder)
    rows = first.collect()
    again = jobs.sample_orders_for_audit(spark, folder).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    ids = [r.sales_order_id for r in rows]
    assert len(ids) == len(set(ids))
    con = duck(folder)
    current = {oid: (cur, units, price, batch) for oid, cur, units, price, batch in con.execute(
        f"WITH {latest_cte('cur', 'sales_order', 'sales_order_id', ties=('currency_id', 'units_sold', 'unit_price'))} "
        "SELECT sales_order_id, currency_id, units_sold, unit_price, batch_ts FROM cur").fetchall()}
    per_currency = {}
    for cur, *_ in current.values():
        per_currency[cur] = per_currency.get(cur, 0) + 1
    drawn = {}
    for r in rows:
        assert current[r.sales_order_id] == (r.currency_id, r.units_sold, r.unit_price, r.batch_ts)
        drawn[r.currency_id] = drawn.get(r.currency_id, 0) + 1
    for cur, n in per_currency.items():
        assert abs(drawn.get(cur, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
