"""Sales reports over the current state of the orders.

An order is landed once per extracted version, so summing landed rows counts
updated orders several times.  These reports first reduce each key to its
current version (largest batch_ts, then last_updated), then pre-aggregate the
orders to the grain of the dimension key before joining the (also current)
dimension rows.  A busy key such as the largest counterparty or its main
delivery address therefore reaches the join as one row, not as its orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.stamps import date_from_text, is_valid_date_text
from ordermart.operators.versions import latest_of
from ordermart.plans.sqltext import latest_cte, valid_date_sql

VALUE_TYPE = "decimal(38,2)"


def current_orders(sales_order: DataFrame, *columns: str) -> DataFrame:
    """Each order once, at its current version, with the columns a report needs."""
    return latest_of(sales_order, "sales_order_id", *columns)


def order_value(df: DataFrame):
    """units_sold x unit_price, null unless both are present."""
    return F.col("units_sold") * F.col("unit_price")


def sales_value_by_currency_month(sales_order: DataFrame) -> DataFrame:
    cur = current_orders(sales_order, "currency_id", "created_at", "units_sold", "unit_price")
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    return cur.groupBy("currency_id", month).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units_sold").alias("units"),
        F.sum(order_value(cur)).cast(VALUE_TYPE).alias("value"))


SALES_VALUE_BY_CURRENCY_MONTH_SQL = f"""
WITH {latest_cte('cur', 'sales_order', 'sales_order_id', ties=('currency_id', 'created_at', 'units_sold', 'unit_price',))}
SELECT currency_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
       count(*) AS orders, sum(units_sold) AS units,
       CAST(sum(units_sold * unit_price) AS DECIMAL(38,2)) AS value
FROM cur GROUP BY 1, 2
"""


def sales_by_department(sales_order: DataFrame, staff: DataFrame,
                        department: DataFrame) -> DataFrame:
    per_staff = current_orders(sales_order, "staff_id", "units_sold").groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units_sold").alias("units"))
    staff_now = latest_of(staff, "staff_id", "department_id")
    dept_now = latest_of(department, "department_id", "department_name")
    joined = per_staff.join(staff_now, "staff_id", "left").join(dept_now, "department_id", "left")
    return joined.groupBy("department_name").agg(
        F.sum("orders").alias("orders"), F.sum("units").alias("units"),
        F.count("staff_id").alias("staff"))


SALES_BY_DEPARTMENT_SQL = f"""
WITH {latest_cte('cur', 'sales_order', 'sales_order_id', ties=('staff_id', 'units_sold',))},
{latest_cte('st', 'staff', 'staff_id')},
{latest_cte('dp', 'department', 'department_id')}
SELECT dp.department_name, count(*) AS orders, sum(cur.units_sold) AS units,
       count(DISTINCT cur.staff_id) AS staff
FROM cur LEFT JOIN st ON cur.staff_id = st.staff_id
LEFT JOIN dp ON st.department_id = dp.department_id
GROUP BY 1
"""


def sales_by_counterparty_country(sales_order: DataFrame, counterparty: DataFrame,
                                  address: DataFrame) -> DataFrame:
    cur = current_orders(sales_order, "counterparty_id", "currency_id", "units_sold", "unit_price")
    per_cp = cur.groupBy("counterparty_id", "currency_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(order_value(cur)).alias("value"))
    cp_now = latest_of(counterparty, "counterparty_id", "legal_address_id")
    addr_now = latest_of(address, "address_id", "country")
    joined = per_cp.join(cp_now, "counterparty_id", "left") \
        .join(addr_now, F.col("legal_address_id") == F.col("address_id"), "left")
    return joined.groupBy("country", "currency_id").agg(
        F.sum("orders").alias("orders"),
        F.count("counterparty_id").alias("counterparties"),
        F.sum("value").cast(VALUE_TYPE).alias("value"))


SALES_BY_COUNTERPARTY_COUNTRY_SQL = f"""
WITH {latest_cte('cur', 'sales_order', 'sales_order_id', ties=('counterparty_id', 'currency_id', 'units_sold', 'unit_price',))},
{latest_cte('cp', 'counterparty', 'counterparty_id')},
{latest_cte('ad', 'address', 'address_id')}
SELECT ad.country, cur.currency_id, count(*) AS orders,
       count(DISTINCT cur.counterparty_id) AS counterparties,
       CAST(sum(cur.units_sold * cur.unit_price) AS DECIMAL(38,2)) AS value
FROM cur LEFT JOIN cp ON cur.counterparty_id = cp.counterparty_id
LEFT JOIN ad ON cp.legal_address_id = ad.address_id
GROUP BY 1, 2
"""


def units_by_delivery_city(sales_order: DataFrame, address: DataFrame) -> DataFrame:
    per_location = current_orders(sales_order, "agreed_delivery_location_id", "counterparty_id", "units_sold").groupBy(
        "agreed_delivery_location_id", "counterparty_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units_sold").alias("units"))
    addr_now = latest_of(address, "address_id", "city")
    joined = per_location.join(
        addr_now, F.col("agreed_delivery_location_id") == F.col("address_id"), "left")
    return joined.groupBy("city").agg(
        F.sum("orders").alias("orders"), F.sum("units").alias("units"),
        F.countDistinct("counterparty_id").alias("counterparties"))


UNITS_BY_DELIVERY_CITY_SQL = f"""
WITH {latest_cte('cur', 'sales_order', 'sales_order_id', ties=('agreed_delivery_location_id', 'counterparty_id', 'units_sold',))},
{latest_cte('ad', 'address', 'address_id')}
SELECT ad.city, count(*) AS orders, sum(cur.units_sold) AS units,
       count(DISTINCT cur.counterparty_id) AS counterparties
FROM cur LEFT JOIN ad ON cur.agreed_delivery_location_id = ad.address_id
GROUP BY 1
"""


def top_designs_by_units(sales_order: DataFrame, design: DataFrame, n: int = 10) -> DataFrame:
    """The n designs with most units over current orders (a top-n report).

    The top-n runs as a per-partition take-ordered followed by a merge of n
    rows per partition; only those n rows meet the design names.
    """
    units = current_orders(sales_order, "design_id", "units_sold").where(F.col("design_id").isNotNull()) \
        .groupBy("design_id").agg(F.sum("units_sold").alias("units"))
    top = units.orderBy(F.col("units").desc_nulls_last(), F.col("design_id").asc()).limit(n)
    names = latest_of(design.join(F.broadcast(top.select("design_id")), "design_id", "left_semi"), "design_id", "design_name")
    ranked = top.join(names, "design_id", "left")
    w = Window.orderBy(F.col("units").desc_nulls_last(), F.col("design_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "design_id", "design_name", "units")


TOP_DESIGNS_BY_UNITS_SQL = f"""
WITH {latest_cte('cur', 'sales_order', 'sales_order_id', ties=('design_id', 'units_sold',))},
{latest_cte('dg', 'design', 'design_id')},
u AS (SELECT design_id, sum(units_sold) AS units FROM cur
      WHERE design_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, u.design_id) AS INTEGER) AS rank,
       u.design_id, dg.design_name, u.units
FROM u LEFT JOIN dg ON u.design_id = dg.design_id
QUALIFY rank <= 10
"""


def top_counterparties_by_value(sales_order: DataFrame, n: int = 10) -> DataFrame:
    """Per currency, the n counterparties with the largest current order value.

    The rank filter lets Spark cut each currency to n rows per partition before
    the shuffle, so a currency holding most orders does not crowd one task.
    """
    cur = current_orders(sales_order, "currency_id", "counterparty_id", "units_sold", "unit_price").where(F.col("counterparty_id").isNotNull())
    per_pair = cur.groupBy("currency_id", "counterparty_id").agg(
        F.sum(order_value(cur)).cast(VALUE_TYPE).alias("value"),
        F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("currency_id").orderBy(F.col("value").desc_nulls_last(),
                                                  F.col("counterparty_id").asc())
    return per_pair.withColumn("rank", F.row_number().over(w).cast("int")) \
        .where(F.col("rank") <= n) \
        .select("currency_id", "rank", "counterparty_id", "value", "orders")


TOP_COUNTERPARTIES_BY_VALUE_SQL = f"""
WITH {latest_cte('cur', 'sales_order', 'sales_order_id', ties=('currency_id', 'counterparty_id', 'units_sold', 'unit_price',))},
v AS (SELECT currency_id, counterparty_id,
             CAST(sum(units_sold * unit_price) AS DECIMAL(38,2)) AS value, count(*) AS orders
      FROM cur WHERE counterparty_id IS NOT NULL GROUP BY 1, 2)
SELECT currency_id, CAST(row_number() OVER (PARTITION BY currency_id
         ORDER BY value DESC NULLS LAST, counterparty_id) AS INTEGER) AS rank,
       counterparty_id, value, orders
FROM v QUALIFY rank <= 10
"""


def orders_by_weekday(sales_order: DataFrame) -> DataFrame:
    cur = current_orders(sales_order, "created_at", "units_sold").where(F.col("created_at").isNotNull())
    day = F.to_date("created_at")
    return cur.groupBy((F.weekday(day) + 1).cast("int").alias("day_of_week"),
                       F.date_format(day, "EEEE").alias("day_name")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units_sold").alias("units"))


ORDERS_BY_WEEKDAY_SQL = f"""
WITH {latest_cte('cur', 'sales_order', 'sales_order_id', ties=('created_at', 'units_sold',))}
SELECT CAST(isodow(created_at) AS INTEGER) AS day_of_week, dayname(created_at) AS day_name,
       count(*) AS orders, sum(units_sold) AS units
FROM cur WHERE created_at IS NOT NULL GROUP BY 1, 2
"""


def delivery_payment_lag(sales_order: DataFrame) -> DataFrame:
    cur = current_orders(sales_order, "agreed_delivery_date", "agreed_payment_date").where(
        is_valid_date_text(F.col("agreed_delivery_date"))
        & is_valid_date_text(F.col("agreed_payment_date")))
    lag = F.datediff(date_from_text(F.col("agreed_payment_date")),
                     date_from_text(F.col("agreed_delivery_date")))
    return cur.groupBy(lag.cast("int").alias("lag_days")).agg(F.count(F.lit(1)).alias("orders"))


DELIVERY_PAYMENT_LAG_SQL = f"""
WITH {latest_cte('cur', 'sales_order', 'sales_order_id', ties=('agreed_delivery_date', 'agreed_payment_date',))}
SELECT CAST(date_diff('day', CAST(agreed_delivery_date AS DATE),
                      CAST(agreed_payment_date AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS orders
FROM cur
WHERE {valid_date_sql('agreed_delivery_date')} AND {valid_date_sql('agreed_payment_date')}
GROUP BY 1
"""
