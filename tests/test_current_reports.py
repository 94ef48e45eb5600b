"""Current-state sales reports against their reference SQL."""

import pytest

from ordermart import jobs
from ordermart.plans import current
from tests.conftest import assert_same, data_dir

CASES = [
    ("sales_value_by_currency_month", current.SALES_VALUE_BY_CURRENCY_MONTH_SQL),
    ("sales_by_department", current.SALES_BY_DEPARTMENT_SQL),
    ("sales_by_counterparty_country", current.SALES_BY_COUNTERPARTY_COUNTRY_SQL),
    ("units_by_delivery_city", current.UNITS_BY_DELIVERY_CITY_SQL),
    ("top_designs_by_units", current.TOP_DESIGNS_BY_UNITS_SQL),
    ("top_counterparties_by_value", current.TOP_COUNTERPARTIES_BY_VALUE_SQL),
    ("orders_by_weekday", current.ORDERS_BY_WEEKDAY_SQL),
    ("delivery_payment_lag", current.DELIVERY_PAYMENT_LAG_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, sql)
