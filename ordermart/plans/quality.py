"""Data-quality checks over the landed rows.

Each check reads whole tables and reports counts or offending rows; none of
them drops anything from the data it checks.  Checks that compare two tables
reduce both sides to distinct keys (map-side) before the anti-join, so the
shuffle carries keys rather than rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.currency import iso_4217, lookup_key
from ordermart.functions.stamps import is_bad_date_text, date_from_text
from ordermart.operators.versions import latest_versions
from ordermart.plans.sqltext import latest_cte, valid_date_sql
from ordermart.schemas import SALES_ORDER, SOURCE_TABLES


def batch_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per source table and batch_ts, each table counted map-side then unioned."""
    parts = [df.groupBy("batch_ts").agg(F.count(F.lit(1)).alias("row_count"))
             .select("batch_ts", F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


BATCH_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT batch_ts, '{t}' AS table_name, count(*) AS row_count FROM {t} GROUP BY 1"
    for t in SOURCE_TABLES)


def null_stamp_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows the change filter can never pick up, and inconsistent stamps."""
    c, u = F.col("created_at"), F.col("last_updated")
    parts = [df.agg(F.count_if(c.isNull() & u.isNull()).alias("both_null_rows"),
                    F.count_if(c.isNotNull() & u.isNull()).alias("update_null_rows"),
                    F.count_if(c.isNotNull() & u.isNotNull() & (u < c)).alias("before_created_rows"))
             .select(F.lit(name).alias("table_name"), "*")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


NULL_STAMP_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
       count(*) FILTER (WHERE created_at IS NULL AND last_updated IS NULL) AS both_null_rows,
       count(*) FILTER (WHERE created_at IS NOT NULL AND last_updated IS NULL) AS update_null_rows,
       count(*) FILTER (WHERE last_updated < created_at) AS before_created_rows FROM {t}"""
    for t in SOURCE_TABLES)


def duplicate_landed_rows(sales_order: DataFrame) -> DataFrame:
    """Order images landed more than once (same columns but batch_ts; nulls equal)."""
    image = [f.name for f in SALES_ORDER.fields if f.name != "batch_ts"]
    return sales_order.groupBy(*image).agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("batch_ts").alias("batches"),
        F.min("batch_ts").alias("first_batch_ts"), F.max("batch_ts").alias("last_batch_ts")
    ).where(F.col("copies") > 1).select(
        "sales_order_id", "last_updated", "copies", "batches", "first_batch_ts", "last_batch_ts")


DUPLICATE_LANDED_ROWS_SQL = """
SELECT sales_order_id, last_updated, count(*) AS copies, count(DISTINCT batch_ts) AS batches,
       min(batch_ts) AS first_batch_ts, max(batch_ts) AS last_batch_ts
FROM sales_order GROUP BY ALL EXCLUDE (batch_ts) HAVING count(*) > 1
""".replace("GROUP BY ALL EXCLUDE (batch_ts)", "GROUP BY sales_order_id, created_at, last_updated, "
            "design_id, staff_id, counterparty_id, units_sold, unit_price, currency_id, "
            "agreed_delivery_date, agreed_payment_date, agreed_delivery_location_id")

AGREED_DATE_COLUMNS = ("agreed_delivery_date", "agreed_payment_date")


def bad_date_rows(sales_order: DataFrame) -> DataFrame:
    """One row per order row and agreed-date column holding non-empty invalid text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value"))
                      for c in AGREED_DATE_COLUMNS])
    exploded = sales_order.select("sales_order_id", "batch_ts", F.explode(pairs).alias("p"))
    return exploded.select("sales_order_id", "batch_ts", "p.column_name", "p.bad_value") \
        .where(is_bad_date_text(F.col("bad_value")))


def _bad_sql(column: str) -> str:
    return (f"SELECT sales_order_id, batch_ts, '{column}' AS column_name, {column} AS bad_value "
            f"FROM sales_order WHERE {column} IS NOT NULL AND {column} <> '' "
            f"AND NOT {valid_date_sql(column)}")


QUARANTINE_BAD_DATES_SQL = "\nUNION ALL\n".join(_bad_sql(c) for c in AGREED_DATE_COLUMNS)


def invalid_currency_codes(currency: DataFrame, sales_order: DataFrame,
                           names: DataFrame | None = None) -> DataFrame:
    """Currencies without an ISO 4217 name, and ids used by orders but never landed."""
    names = names if names is not None else iso_4217(currency.sparkSession)
    latest = latest_versions(currency, ["currency_id"]).select("currency_id", "currency_code")
    checked = latest.join(F.broadcast(names), lookup_key(F.col("currency_code")) == F.col("alpha_3"),
                          "left").select("currency_id", "currency_code",
                                         F.col("alpha_3").isNull().alias("_invalid"),
                                         F.lit(True).alias("known"))
    used = sales_order.where(F.col("currency_id").isNotNull()).groupBy("currency_id").agg(
        F.count(F.lit(1)).alias("order_rows"))
    both = checked.join(used, "currency_id", "full")
    return both.where(F.col("_invalid") | F.col("known").isNull()).select(
        "currency_id", "currency_code", F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        F.coalesce(F.col("order_rows"), F.lit(0)).cast("bigint").alias("order_rows"))


def orphan_fact_keys(sales_order: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Order rows whose foreign keys match no landed row of the target table.

    One pass over the orders turns the five key columns into (check, value) pairs; the
    target ids join them as pairs without order rows.  All are counted map-side and meet
    in one aggregation, so that neither order rows nor ids are sorted for a join.
    """
    checks = ORPHAN_CHECKS
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("check"), F.col(col).alias("value"))
                                for i, (col, _, _) in enumerate(checks)]))
    used = sales_order.select(pairs.alias("p")).select("p.*", F.lit(1).cast("bigint").alias("rows"))
    known = [targets[table].select(F.lit(i).alias("check"), F.col(key).alias("value"), F.lit(None).cast("bigint").alias("rows"))
             for i, (_, table, key) in enumerate(checks)]
    values = reduce(DataFrame.unionByName, known, used).where(F.col("value").isNotNull()).groupBy("check", "value").agg(
        F.count("rows").alias("rows"), F.max(F.col("rows").isNull()).alias("known"))
    orphans = values.where(~F.col("known")).groupBy("check").agg(
        F.sum("rows").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_keys"))
    spark = sales_order.sparkSession
    all_checks = spark.createDataFrame([(i, c) for i, (c, _, _) in enumerate(checks)], "check int, key_column string")
    return F.broadcast(all_checks).join(orphans, "check", "left").select(
        "key_column", F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_keys", F.lit(0)).cast("bigint").alias("orphan_keys"))


# (sales_order column, target table, target key) checked by orphan_fact_keys.
ORPHAN_CHECKS = (
    ("staff_id", "staff", "staff_id"),
    ("counterparty_id", "counterparty", "counterparty_id"),
    ("currency_id", "currency", "currency_id"),
    ("design_id", "design", "design_id"),
    ("agreed_delivery_location_id", "address", "address_id"),
)

ORPHAN_FACT_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{col}' AS key_column, count(*) AS orphan_rows, count(DISTINCT {col}) AS orphan_keys
FROM sales_order WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {table}
                                                             WHERE {key} IS NOT NULL)"""
    for col, table, key in ORPHAN_CHECKS)


def dimension_orphans(staff: DataFrame, department: DataFrame, counterparty: DataFrame,
                      address: DataFrame) -> DataFrame:
    """Latest staff whose department, and counterparties whose legal address, do not exist."""
    staff_now = latest_versions(staff, ["staff_id"]).where(F.col("department_id").isNotNull())
    depts = department.select("department_id").distinct()
    lost_staff = staff_now.join(depts, "department_id", "left_anti").select(
        F.lit("staff").alias("table_name"), F.col("staff_id").alias("row_id"),
        F.col("department_id").alias("missing_id"))
    cp_now = latest_versions(counterparty, ["counterparty_id"]).where(
        F.col("legal_address_id").isNotNull())
    addrs = address.select(F.col("address_id").alias("legal_address_id")).distinct()
    lost_cp = cp_now.join(addrs, "legal_address_id", "left_anti").select(
        F.lit("counterparty").alias("table_name"), F.col("counterparty_id").alias("row_id"),
        F.col("legal_address_id").alias("missing_id"))
    return lost_staff.unionByName(lost_cp)


DIMENSION_ORPHANS_SQL = f"""
WITH {latest_cte('st', 'staff', 'staff_id')},
{latest_cte('cp', 'counterparty', 'counterparty_id')}
SELECT 'staff' AS table_name, staff_id AS row_id, department_id AS missing_id FROM st
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM department)
UNION ALL
SELECT 'counterparty', counterparty_id, legal_address_id FROM cp
WHERE legal_address_id IS NOT NULL AND legal_address_id NOT IN (SELECT address_id FROM address)
"""

CALENDAR_START = "2020-01-01"
CALENDAR_END = "2039-09-01"


def calendar_coverage_check(sales_order: DataFrame, start: str = CALENDAR_START,
                            end: str = CALENDAR_END) -> DataFrame:
    """Whether the fact's four dates fall inside the calendar's range.

    One scan computes every column's statistics together; the single result row
    is then unpivoted into one row per date column.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    dates = {
        "created_date": F.to_date("created_at"),
        "last_updated_date": F.to_date("last_updated"),
        "agreed_payment_date": date_from_text(F.col("agreed_payment_date")),
        "agreed_delivery_date": date_from_text(F.col("agreed_delivery_date")),
    }
    aggs = []
    for name, d in dates.items():
        aggs += [F.count(d).alias(f"{name}__n"), F.min(d).alias(f"{name}__min"),
                 F.max(d).alias(f"{name}__max"),
                 F.count_if((d < lo) | (d > hi)).alias(f"{name}__out")]
    stats = sales_order.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(
        F.lit(name).alias("column_name"), F.col(f"{name}__n").alias("dated_rows"),
        F.col(f"{name}__min").alias("min_date"), F.col(f"{name}__max").alias("max_date"),
        F.col(f"{name}__out").alias("outside_rows")) for name in dates]))
    return stats.select(rows.alias("r")).select("r.*")


def _coverage_sql(name: str, expr: str) -> str:
    return (f"SELECT '{name}' AS column_name, count(d) AS dated_rows, min(d) AS min_date, "
            f"max(d) AS max_date, count(*) FILTER (WHERE d < DATE '{CALENDAR_START}' OR "
            f"d > DATE '{CALENDAR_END}') AS outside_rows FROM (SELECT {expr} AS d FROM sales_order)")


CALENDAR_COVERAGE_CHECK_SQL = "\nUNION ALL\n".join([
    _coverage_sql("created_date", "CAST(created_at AS DATE)"),
    _coverage_sql("last_updated_date", "CAST(last_updated AS DATE)"),
    _coverage_sql("agreed_payment_date", f"CASE WHEN {valid_date_sql('agreed_payment_date')} "
                  "THEN CAST(agreed_payment_date AS DATE) END"),
    _coverage_sql("agreed_delivery_date", f"CASE WHEN {valid_date_sql('agreed_delivery_date')} "
                  "THEN CAST(agreed_delivery_date AS DATE) END"),
])


def _iso_values_sql() -> str:
    from ordermart.functions.currency import ISO_4217
    return ", ".join(f"('{code}')" for code, _ in ISO_4217)


INVALID_CURRENCY_CODES_SQL = f"""
WITH {latest_cte('c', 'currency', 'currency_id')},
iso(code) AS (VALUES {_iso_values_sql()}),
used AS (SELECT currency_id, count(*) AS n FROM sales_order
         WHERE currency_id IS NOT NULL GROUP BY 1)
SELECT coalesce(c.currency_id, used.currency_id) AS currency_id, c.currency_code,
       c.currency_id IS NOT NULL AS known, coalesce(used.n, 0) AS order_rows
FROM c FULL JOIN used ON c.currency_id = used.currency_id
WHERE c.currency_id IS NULL OR c.currency_code IS NULL
   OR upper(c.currency_code) NOT IN (SELECT code FROM iso)
"""
