"""Snapshots and version histories rebuilt from the landed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.stamps import stamp
from ordermart.operators.star import ADDRESS_FIELDS, legal_address_columns
from ordermart.operators.versions import (as_of, effective_versions, latest_versions,
                                          version_history)
from ordermart.plans.sqltext import latest_cte
from ordermart.schemas import DIM_STAFF, SALES_ORDER


def source_snapshot_as_of(sales_order: DataFrame, as_of_ts: dt.datetime) -> DataFrame:
    """The source table as of one extraction: latest landed version per order.

    The batch filter is a plain comparison on batch_ts, so it reaches the scan.
    """
    landed = sales_order.where(F.col("batch_ts") <= stamp(as_of_ts))
    return latest_versions(landed, ["sales_order_id"])


SOURCE_SNAPSHOT_AS_OF_SQL = f"""
WITH {latest_cte('snap', 'sales_order', 'sales_order_id',
                 "(SELECT * FROM sales_order WHERE batch_ts <= TIMESTAMP '2024-09-20 00:00:00')")}
SELECT * FROM snap
"""


def dim_staff_current(staff: DataFrame, department: DataFrame) -> DataFrame:
    staff_now = latest_versions(staff, ["staff_id"])
    dept_now = latest_versions(department, ["department_id"]).select(
        "department_id", "department_name", "location")
    return staff_now.join(dept_now, "department_id", "left").select(
        *[f.name for f in DIM_STAFF.fields])


DIM_STAFF_CURRENT_SQL = f"""
WITH {latest_cte('st', 'staff', 'staff_id')},
{latest_cte('dp', 'department', 'department_id')}
SELECT st.staff_id, st.first_name, st.last_name, dp.department_name, dp.location,
       st.email_address
FROM st LEFT JOIN dp ON st.department_id = dp.department_id
"""


def dim_counterparty_current(counterparty: DataFrame, address: DataFrame) -> DataFrame:
    cp_now = latest_versions(counterparty, ["counterparty_id"])
    addr_now = latest_versions(address, ["address_id"]).select(
        F.col("address_id").alias("_addr_id"), *[F.col(c).alias("_a_" + c) for c in ADDRESS_FIELDS])
    joined = cp_now.join(addr_now, F.col("legal_address_id") == F.col("_addr_id"), "left")
    return joined.select("counterparty_id", "counterparty_legal_name",
                         *legal_address_columns("_a_"))


DIM_COUNTERPARTY_CURRENT_SQL = f"""
WITH {latest_cte('cp', 'counterparty', 'counterparty_id')},
{latest_cte('ad', 'address', 'address_id')}
SELECT cp.counterparty_id, cp.counterparty_legal_name,
       ad.address_line_1 AS counterparty_legal_address_line_1,
       ad.address_line_2 AS counterparty_legal_address_line_2,
       ad.district AS counterparty_legal_district, ad.city AS counterparty_legal_city,
       ad.postal_code AS counterparty_legal_postal_code,
       ad.country AS counterparty_legal_country, ad.phone AS counterparty_legal_phone_number
FROM cp LEFT JOIN ad ON cp.legal_address_id = ad.address_id
"""


def staff_department_history(staff: DataFrame) -> DataFrame:
    return version_history(staff, ["staff_id"]).select(
        "staff_id", "department_id", "email_address", "last_updated", "valid_from",
        "valid_to", "is_current")


def _history_sql(table: str, key: str, cols: str, out: str) -> str:
    return f"""
WITH v AS (SELECT * EXCLUDE (batch_ts), min(batch_ts) AS valid_from FROM {table}
           GROUP BY ALL),
o AS (SELECT *, lead(valid_from) OVER (PARTITION BY {key}
             ORDER BY valid_from, last_updated NULLS FIRST) AS valid_to,
             row_number() OVER (PARTITION BY {key}
             ORDER BY valid_from DESC, last_updated DESC NULLS LAST) = 1 AS is_current FROM v)
SELECT {out} FROM o
"""


STAFF_DEPARTMENT_HISTORY_SQL = _history_sql(
    "staff", "staff_id", "", "staff_id, department_id, email_address, last_updated, "
    "valid_from, valid_to, is_current")


def counterparty_address_history(counterparty: DataFrame) -> DataFrame:
    return version_history(counterparty, ["counterparty_id"]).select(
        "counterparty_id", "legal_address_id", "counterparty_legal_name", "last_updated",
        "valid_from", "valid_to", "is_current")


COUNTERPARTY_ADDRESS_HISTORY_SQL = _history_sql(
    "counterparty", "counterparty_id", "", "counterparty_id, legal_address_id, "
    "counterparty_legal_name, last_updated, valid_from, valid_to, is_current")


def order_version_history(sales_order: DataFrame) -> DataFrame:
    """Per order: distinct versions, landed rows, first/last batch and change stamp.

    Two aggregations, both combining map-side: first per version (all columns
    but batch_ts), then per order.
    """
    version_cols = [f.name for f in SALES_ORDER.fields if f.name != "batch_ts"]
    per_version = sales_order.groupBy(*version_cols).agg(
        F.count(F.lit(1)).alias("rows"), F.min("batch_ts").alias("first_b"),
        F.max("batch_ts").alias("last_b"))
    return per_version.groupBy("sales_order_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("rows").alias("landed_rows"),
        F.min("first_b").alias("first_batch_ts"), F.max("last_b").alias("last_batch_ts"),
        F.min("last_updated").alias("first_change_ts"),
        F.max("last_updated").alias("last_change_ts"))


ORDER_VERSION_HISTORY_SQL = """
SELECT sales_order_id,
       count(DISTINCT (created_at, last_updated, design_id, staff_id, counterparty_id,
                       units_sold, unit_price, currency_id, agreed_delivery_date,
                       agreed_payment_date, agreed_delivery_location_id)) AS versions,
       count(*) AS landed_rows, min(batch_ts) AS first_batch_ts, max(batch_ts) AS last_batch_ts,
       min(last_updated) AS first_change_ts, max(last_updated) AS last_change_ts
FROM sales_order GROUP BY 1
"""


def orders_by_department_at_order_time(sales_order: DataFrame, staff: DataFrame,
                                       department: DataFrame) -> DataFrame:
    """Order rows by the department their staff member had when the row was landed.

    Staff versions and department versions are first cut into one table of
    intervals, in which a staff member has one department name.  It grows with
    the staff, not the orders, so the orders, reduced to (staff, batch, order)
    with a row count, are joined once, and only to something small.
    """
    rows = sales_order.groupBy("staff_id", "batch_ts", "sales_order_id").agg(
        F.count(F.lit(1)).alias("order_rows"))
    member = version_history(staff, ["staff_id"]).select(
        "staff_id", "department_id", "valid_from", "valid_to").alias("m")
    named = effective_versions(department, ["department_id"]).select(
        "department_id", "department_name", "valid_from", "valid_until").alias("n")
    overlap = (F.col("m.department_id") == F.col("n.department_id")) \
        & (F.col("n.valid_from") < F.coalesce("m.valid_to", F.lit("9999-12-31").cast("timestamp_ntz"))) \
        & (F.col("m.valid_from") < F.coalesce("n.valid_until", F.lit("9999-12-31").cast("timestamp_ntz")))
    placed = member.join(named, overlap).select(  # least() skips nulls, which stand for no end
        "staff_id", "department_name", F.greatest("m.valid_from", "n.valid_from").alias("valid_from"),
        F.least("m.valid_to", "n.valid_until").alias("valid_to"))
    return as_of(rows, placed, "staff_id", "staff_id", "batch_ts", prefix="p_") \
        .groupBy(F.col("p_department_name").alias("department_name")).agg(
            F.sum("order_rows").alias("order_rows"), F.countDistinct("sales_order_id").alias("orders"))


ORDERS_BY_DEPARTMENT_AT_ORDER_TIME_SQL = """
WITH v AS (SELECT * EXCLUDE (batch_ts), min(batch_ts) AS valid_from FROM staff GROUP BY ALL),
sv AS (SELECT staff_id, department_id, valid_from,
              lead(valid_from) OVER (PARTITION BY staff_id
                                     ORDER BY valid_from, last_updated NULLS FIRST) AS valid_to
       FROM v),
so AS (SELECT s.sales_order_id, s.batch_ts, sv.department_id
       FROM sales_order s LEFT JOIN sv ON s.staff_id = sv.staff_id
        AND sv.valid_from <= s.batch_ts AND (sv.valid_to IS NULL OR s.batch_ts < sv.valid_to)),
dv AS (SELECT d.*, row_number() OVER (PARTITION BY so.sales_order_id, so.batch_ts,
              so.department_id, so.rowid ORDER BY d.batch_ts DESC, d.last_updated DESC NULLS LAST) AS rn,
              so.sales_order_id AS oid, so.rowid AS rid
       FROM (SELECT *, row_number() OVER () AS rowid FROM so) so
       LEFT JOIN department d ON d.department_id = so.department_id AND d.batch_ts <= so.batch_ts)
SELECT department_name, count(*) AS order_rows, count(DISTINCT oid) AS orders
FROM dv WHERE rn = 1 GROUP BY 1
"""
