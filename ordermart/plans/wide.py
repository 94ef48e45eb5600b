"""Tables for reporting tools and checks: the wide sales table, double counterparties, sales by staff version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.calendar import FIRST_CALENDAR_DAY, calendar_extension, dim_date
from ordermart.functions.currency import iso_4217, lookup_key
from ordermart.functions.stamps import date_from_text
from ordermart.operators.versions import as_of, latest_of, latest_versions, version_history
from ordermart.plans.sqltext import latest_cte, valid_date_sql
from ordermart.sources.files import path_exists


def current_sales_wide(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per current order with the attributes of all its dimensions.

    Every join is a left join on a key that is unique on the right, so no order
    is lost or doubled; small dimensions are broadcast once Spark has measured them.
    """
    orders = latest_versions(tables["sales_order"], ["sales_order_id"])
    department = latest_of(tables["department"], "department_id", "department_name")
    staff = latest_of(tables["staff"], "staff_id", "first_name", "last_name", "department_id") \
        .join(department, "department_id", "left") \
        .select("staff_id", F.col("first_name").alias("staff_first_name"), F.col("last_name").alias("staff_last_name"),
                "department_name")
    address = latest_of(tables["address"], "address_id", "city", "country")
    legal = address.select(F.col("address_id").alias("legal_address_id"), F.col("country").alias("counterparty_country"))
    counterparty = latest_of(tables["counterparty"], "counterparty_id", "counterparty_legal_name", "legal_address_id") \
        .join(legal, "legal_address_id", "left").drop("legal_address_id")
    delivery = address.select(F.col("address_id").alias("agreed_delivery_location_id"), F.col("city").alias("delivery_city"),
                              F.col("country").alias("delivery_country"))
    names = F.broadcast(iso_4217(orders.sparkSession))  # a fixed list
    currency = latest_of(tables["currency"], "currency_id", "currency_code") \
        .join(names, lookup_key(F.col("currency_code")) == F.col("alpha_3"), "left")
    return orders.join(staff, "staff_id", "left").join(counterparty, "counterparty_id", "left") \
        .join(delivery, "agreed_delivery_location_id", "left") \
        .join(latest_of(tables["design"], "design_id", "design_name"), "design_id", "left") \
        .join(currency, "currency_id", "left") \
        .select("sales_order_id", F.to_date("created_at").alias("created_date"),
                *[date_from_text(F.col(c)).alias(c) for c in ("agreed_delivery_date", "agreed_payment_date")],
                "units_sold", "unit_price",
                (F.col("units_sold") * F.col("unit_price")).cast("decimal(38,2)").alias("order_value"),
                "currency_code", "currency_name", "design_name", "staff_first_name", "staff_last_name", "department_name",
                "counterparty_legal_name", "counterparty_country", "delivery_city", "delivery_country")


CURRENT_SALES_WIDE_SQL = f"""
WITH {latest_cte('o', 'sales_order', 'sales_order_id')}, {latest_cte('s', 'staff', 'staff_id')},
{latest_cte('d', 'department', 'department_id')}, {latest_cte('c', 'counterparty', 'counterparty_id')},
{latest_cte('a', 'address', 'address_id')}, {latest_cte('g', 'design', 'design_id')},
{latest_cte('u', 'currency', 'currency_id')}
SELECT o.sales_order_id, CAST(o.created_at AS DATE) AS created_date,
       CASE WHEN {valid_date_sql('o.agreed_delivery_date')} THEN TRY_CAST(o.agreed_delivery_date AS DATE) END AS agreed_delivery_date,
       CASE WHEN {valid_date_sql('o.agreed_payment_date')} THEN TRY_CAST(o.agreed_payment_date AS DATE) END AS agreed_payment_date,
       o.units_sold, o.unit_price, o.units_sold * o.unit_price AS order_value, u.currency_code, g.design_name,
       s.first_name AS staff_first_name, s.last_name AS staff_last_name, d.department_name, c.counterparty_legal_name,
       l.country AS counterparty_country, a.city AS delivery_city, a.country AS delivery_country
FROM o LEFT JOIN s USING (staff_id) LEFT JOIN d ON s.department_id = d.department_id
LEFT JOIN c ON o.counterparty_id = c.counterparty_id LEFT JOIN a l ON c.legal_address_id = l.address_id
LEFT JOIN a ON o.agreed_delivery_location_id = a.address_id LEFT JOIN g ON o.design_id = g.design_id
LEFT JOIN u ON o.currency_id = u.currency_id
"""


def duplicate_counterparties(counterparty: DataFrame, address: DataFrame, sales_order: DataFrame) -> DataFrame:
    """Counterparties whose current legal names are the same but for case and blanks, with their order counts."""
    current = latest_of(counterparty, "counterparty_id", "counterparty_legal_name", "legal_address_id")
    name = F.lower(F.trim(F.regexp_replace("counterparty_legal_name", " +", " ")))
    named = current.withColumn("name", name).where("name != ''")
    groups = named.groupBy("name").agg(F.min("counterparty_id").alias("group_id"), F.count("*").alias("n")).where("n > 1")
    country = latest_of(address, "address_id", "country")
    orders = latest_of(sales_order, "sales_order_id", "counterparty_id").groupBy("counterparty_id").agg(F.count("*").alias("orders"))
    return named.join(groups, "name").join(country, F.col("legal_address_id") == F.col("address_id"), "left") \
        .join(orders, "counterparty_id", "left") \
        .select("counterparty_id", "group_id", "counterparty_legal_name", "country",
                F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))


DUPLICATE_COUNTERPARTIES_SQL = f"""
WITH {latest_cte('c', 'counterparty', 'counterparty_id')}, {latest_cte('a', 'address', 'address_id')},
{latest_cte('o', 'sales_order', 'sales_order_id')},
n AS (SELECT *, lower(trim(regexp_replace(counterparty_legal_name, ' +', ' ', 'g'), ' ')) AS name FROM c),
g AS (SELECT name, min(counterparty_id) AS group_id FROM n WHERE name <> '' GROUP BY 1 HAVING count(*) > 1)
SELECT n.counterparty_id, group_id, counterparty_legal_name, a.country,
       (SELECT count(*) FROM o WHERE o.counterparty_id = n.counterparty_id) AS orders
FROM n JOIN g USING (name) LEFT JOIN a ON n.legal_address_id = a.address_id
"""


def staff_sales_at_order_time(sales_order: DataFrame, staff: DataFrame) -> DataFrame:
    """Orders and units of each staff version, by the version in force when an order version was landed."""
    columns = [c for c in sales_order.columns if c != "batch_ts"]
    versions = sales_order.groupBy(*columns).agg(F.min("batch_ts").alias("landed"))
    history = version_history(staff, ["staff_id"]).select("staff_id", "department_id", "valid_from", "valid_to")
    placed = as_of(versions.select("sales_order_id", "staff_id", "units_sold", "last_updated", "landed"), history,
                   "staff_id", "staff_id", "landed", prefix="v_")
    newest = F.max(F.struct("landed", "last_updated", "units_sold")).alias("newest")
    each = placed.groupBy("v_staff_id", "v_valid_from", "v_department_id", "sales_order_id").agg(newest)
    return each.groupBy(F.col("v_staff_id").alias("staff_id"), F.col("v_valid_from").alias("valid_from"),
                        F.col("v_department_id").alias("department_id")) \
        .agg(F.count("*").alias("orders"), F.sum("newest.units_sold").alias("units"))


STAFF_SALES_AT_ORDER_TIME_SQL = """
WITH sv AS (SELECT * EXCLUDE (batch_ts), min(batch_ts) AS valid_from FROM staff GROUP BY ALL),
h AS (SELECT staff_id, department_id, valid_from,
             lead(valid_from) OVER (PARTITION BY staff_id ORDER BY valid_from, last_updated NULLS FIRST) AS valid_to FROM sv),
ov AS (SELECT * EXCLUDE (batch_ts), min(batch_ts) AS landed FROM sales_order GROUP BY ALL),
p AS (SELECT h.staff_id, h.valid_from, h.department_id, ov.sales_order_id, ov.units_sold,
             row_number() OVER (PARTITION BY h.staff_id, h.valid_from, ov.sales_order_id
                                ORDER BY landed DESC, last_updated DESC NULLS LAST, units_sold DESC NULLS LAST) AS r
      FROM ov LEFT JOIN h ON ov.staff_id = h.staff_id AND h.valid_from <= landed AND (h.valid_to IS NULL OR landed < h.valid_to))
SELECT staff_id, valid_from, department_id, count(*) AS orders, sum(units_sold) AS units FROM p WHERE r = 1 GROUP BY ALL
"""


def extend_stored_calendar(spark: SparkSession, path: str, today: dt.date, start: dt.date = FIRST_CALENDAR_DAY) -> None:
    """Append the days that a run at `today` must add to the calendar stored at `path`.

    The last stored day comes from the calendar itself, so a run repeated adds nothing.
    """
    last = spark.read.parquet(path).agg(F.max("date_id")).first()[0] if path_exists(spark, path) else None
    days = calendar_extension(last, today, start=start)
    if days:
        dim_date(spark, *days).withColumn("added_on", F.lit(today)).write.mode("append").parquet(path)


EXTENDED_CALENDAR_SQL = """
WITH RECURSIVE runs AS (SELECT d, row_number() OVER (ORDER BY d) AS n FROM
    (SELECT DISTINCT CAST(batch_ts AS DATE) AS d FROM sales_order UNION SELECT DATE '2026-01-01')),
steps AS (SELECT n, d, DATE '2020-01-01' AS lo, CAST(d + INTERVAL 15 YEAR AS DATE) AS hi FROM runs WHERE n = 1
          UNION ALL
          SELECT r.n, r.d, s.hi + 1, CASE WHEN s.hi - r.d <= 5111 THEN CAST(r.d + INTERVAL 50 YEAR AS DATE) ELSE s.hi END
          FROM steps s JOIN runs r ON r.n = s.n + 1)
SELECT CAST(x AS DATE) AS date_id, year(x) AS year, month(x) AS month, day(x) AS day, isodow(x) AS day_of_week,
       dayname(x) AS day_name, monthname(x) AS month_name, quarter(x) AS quarter, d AS added_on
FROM steps, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS t(x) WHERE lo <= hi
"""

WAREHOUSE_FACT_BY_DAY_SQL = """
SELECT CAST(batch_ts AS DATE) AS batch_date, count(*) AS fact_rows, count(DISTINCT sales_order_id) AS orders
FROM sales_order GROUP BY 1
"""
