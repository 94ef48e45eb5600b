"""Row-level jobs: the change filter, the source scan and the star shapes over whole tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.stamps import split_timestamps, stamp
from ordermart.operators import star
from ordermart.operators.versions import latest_versions
from ordermart.plans.sqltext import latest_cte


def changed_since(lo: dt.datetime | None) -> Column:
    """Created or updated strictly after `lo`; a null stamp never passes.

    With no cursor (a first, full load) any row with a stamp passes.  Kept to
    plain comparisons so the scan receives it as pushed filters.
    """
    c, u = F.col("created_at"), F.col("last_updated")
    if lo is None:
        return c.isNotNull() | u.isNotNull()
    return (c > stamp(lo)) | (u > stamp(lo))


def not_after(hi: dt.datetime) -> Column:
    """Neither non-null stamp is after `hi`, so windows never overlap."""
    c, u = F.col("created_at"), F.col("last_updated")
    return (c.isNull() | (c <= stamp(hi))) & (u.isNull() | (u <= stamp(hi)))


def in_window(lo: dt.datetime | None, hi: dt.datetime | None) -> Column:
    cond = changed_since(lo)
    return cond if hi is None else cond & not_after(hi)


def changed_rows(df: DataFrame, lo: dt.datetime | None, hi: dt.datetime | None = None) -> DataFrame:
    """Rows created or updated after the cursor (and, if given, not after `hi`)."""
    return df.where(in_window(lo, hi))


CHANGED_ROWS_SQL = """
SELECT * FROM sales_order
WHERE created_at > TIMESTAMP '2024-09-15 00:00:00' OR last_updated > TIMESTAMP '2024-09-15 00:00:00'
"""
SOURCE_TABLE_SCAN_SQL = "SELECT * FROM sales_order"

ENCODE_FOR_JSON_SQL = """
SELECT sales_order_id, strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') AS created_at,
       strftime(last_updated, '%Y-%m-%d %H:%M:%S.%f') AS last_updated, design_id, staff_id,
       counterparty_id, units_sold, CAST(unit_price AS DOUBLE) AS unit_price, currency_id,
       agreed_delivery_date, agreed_payment_date, agreed_delivery_location_id,
       strftime(batch_ts, '%Y-%m-%d %H:%M:%S.%f') AS batch_ts
FROM sales_order
"""


def split_timestamp_columns(sales_order: DataFrame) -> DataFrame:
    return split_timestamps(sales_order).select(
        "sales_order_id", "batch_ts", "created_date", "created_time", "last_updated_date",
        "last_updated_time")


SPLIT_TIMESTAMPS_SQL = """
SELECT sales_order_id, batch_ts, strftime(created_at, '%Y-%m-%d') AS created_date,
       strftime(created_at, '%H:%M:%S.%f') AS created_time,
       strftime(last_updated, '%Y-%m-%d') AS last_updated_date,
       strftime(last_updated, '%H:%M:%S.%f') AS last_updated_time
FROM sales_order
"""

FACT_SALES_ORDER_SQL = """
SELECT sales_order_id, strftime(created_at, '%Y-%m-%d') AS created_date,
       strftime(created_at, '%H:%M:%S.%f') AS created_time,
       strftime(last_updated, '%Y-%m-%d') AS last_updated_date,
       strftime(last_updated, '%H:%M:%S.%f') AS last_updated_time,
       staff_id AS sales_staff_id, counterparty_id, units_sold, unit_price, currency_id,
       design_id, agreed_payment_date, agreed_delivery_date, agreed_delivery_location_id
FROM sales_order
"""


def fact_rows(sales_order: DataFrame) -> DataFrame:
    return star.fact_sales_order(sales_order.drop("batch_ts"))


def location_rows(address: DataFrame) -> DataFrame:
    return star.dim_location(address.drop("batch_ts"))


DIM_LOCATION_SQL = """
SELECT address_id AS location_id, address_line_1, address_line_2, district, city, postal_code,
       country, phone FROM address
"""


def design_rows(design: DataFrame) -> DataFrame:
    return star.dim_design(design.drop("batch_ts"))


DIM_DESIGN_SQL = "SELECT design_id, design_name, file_location, file_name FROM design"


def staff_rows(staff: DataFrame, department: DataFrame) -> DataFrame:
    return star.dim_staff(staff.drop("batch_ts"), latest_versions(department, ["department_id"]))


DIM_STAFF_SQL = f"""
WITH {latest_cte('dp', 'department', 'department_id')}
SELECT s.staff_id, s.first_name, s.last_name, dp.department_name, dp.location, s.email_address
FROM staff s LEFT JOIN dp ON s.department_id = dp.department_id
"""


def counterparty_rows(counterparty: DataFrame, address: DataFrame) -> DataFrame:
    return star.dim_counterparty(counterparty.drop("batch_ts"),
                                 latest_versions(address, ["address_id"]))


DIM_COUNTERPARTY_SQL = f"""
WITH {latest_cte('ad', 'address', 'address_id')}
SELECT c.counterparty_id, c.counterparty_legal_name,
       ad.address_line_1 AS counterparty_legal_address_line_1,
       ad.address_line_2 AS counterparty_legal_address_line_2,
       ad.district AS counterparty_legal_district, ad.city AS counterparty_legal_city,
       ad.postal_code AS counterparty_legal_postal_code, ad.country AS counterparty_legal_country,
       ad.phone AS counterparty_legal_phone_number
FROM counterparty c LEFT JOIN ad ON c.legal_address_id = ad.address_id
"""


def currency_rows(currency: DataFrame) -> DataFrame:
    return star.dim_currency(currency.drop("batch_ts"))


def _currency_sql() -> str:
    from ordermart.functions.currency import ISO_4217
    values = ", ".join("('{}', '{}')".format(c, n.replace("'", "''")) for c, n in ISO_4217)
    return f"""
WITH iso(alpha_3, currency_name) AS (VALUES {values})
SELECT c.currency_id, c.currency_code, iso.currency_name
FROM currency c LEFT JOIN iso ON upper(c.currency_code) = iso.alpha_3
"""


DIM_CURRENCY_SQL = _currency_sql()


def sorted_locations(address: DataFrame) -> DataFrame:
    return star.sort_by_key(location_rows(address), "location_id")


def star_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six source-fed star tables over whole source tables, one star row per source row; the id comes first."""
    return {"fact_sales_order": fact_rows(tables["sales_order"]), "dim_staff": staff_rows(tables["staff"], tables["department"]),
            "dim_counterparty": counterparty_rows(tables["counterparty"], tables["address"]),
            "dim_location": location_rows(tables["address"]), "dim_design": design_rows(tables["design"]),
            "dim_currency": currency_rows(tables["currency"])}


ROWS_PER_STAR_ID_SQL = " UNION ALL ".join(
    f"SELECT '{star_table}' AS table_name, {key} AS row_id, count(*) AS row_count, 1 AS files FROM {table} GROUP BY {key}"
    for star_table, table, key in (
        ("fact_sales_order", "sales_order", "sales_order_id"), ("dim_staff", "staff", "staff_id"),
        ("dim_counterparty", "counterparty", "counterparty_id"), ("dim_location", "address", "address_id"),
        ("dim_design", "design", "design_id"), ("dim_currency", "currency", "currency_id")))
