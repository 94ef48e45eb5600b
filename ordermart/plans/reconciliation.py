"""Comparing the warehouse's orders with those of the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.star import fact_sales_order
from ordermart.operators.versions import latest_versions
from ordermart.plans.load import restore_temporal_types
from ordermart.plans.sqltext import valid_date_sql
from ordermart.schemas import FACT_SALES_ORDER

#: Newest first: the landing batch, then the change stamp, which the fact keeps as date and time.
NEWEST = ("batch_ts", "last_updated_date", "last_updated_time")


def committed_batches(landed: DataFrame, extract_runs: DataFrame) -> DataFrame:
    """The landed rows whose batch belongs to a committed extraction run."""
    runs = extract_runs.where("status = 'committed'").select(F.col("window_hi").alias("batch_ts"))
    return landed.join(runs, "batch_ts", "left_semi").select(*landed.columns)


def warehouse_reconciliation(sales_order: DataFrame, fact: DataFrame) -> DataFrame:
    """Orders whose current source row the warehouse's `fact` lacks or holds otherwise.

    Both sides are reduced to one row per order, in the shape in which facts are
    loaded; an unchanged row that was landed again is no difference.
    """
    columns = FACT_SALES_ORDER.fieldNames()
    loaded = restore_temporal_types(fact_sales_order(sales_order), keep_bad_rows=True)
    source, held = (latest_versions(side.select(*columns, "batch_ts"), ["sales_order_id"], order=NEWEST)
                    for side in (loaded, fact))
    differs = F.array_compact(F.array(*(
        F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"w.{c}")), F.lit(c)) for c in columns if c != "sales_order_id")))
    missing = F.col("w.batch_ts").isNull()
    compared = source.alias("s").join(held.alias("w"), F.col("s.sales_order_id").eqNullSafe(F.col("w.sales_order_id")), "left")
    return compared.select(
        "s.sales_order_id", F.when(missing, "missing").otherwise("outdated").alias("problem"),
        F.when(~missing, differs).alias("differs"), F.col("s.batch_ts").alias("source_batch_ts"),
        F.col("w.batch_ts").alias("warehouse_batch_ts")).where("problem = 'missing' OR size(differs) > 0")


def _reconciliation_sql() -> str:
    shape = {"created_date": "CAST(created_at AS DATE)", "created_time": "CAST(created_at AS TIME)",
             "last_updated_date": "CAST(last_updated AS DATE)", "last_updated_time": "CAST(last_updated AS TIME)",
             "sales_staff_id": "staff_id"}
    for c in ("agreed_payment_date", "agreed_delivery_date"):
        shape[c] = f"CASE WHEN {valid_date_sql(c)} THEN try_cast({c} AS DATE) END"
    columns = FACT_SALES_ORDER.fieldNames()
    order = ", ".join(f"{c} DESC NULLS LAST" for c in dict.fromkeys([*NEWEST, *columns[1:]]))
    newest = f"QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY {order}) = 1"
    differs = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM w.{c} THEN '{c}' END" for c in columns[1:])
    return f"""
WITH f AS (SELECT {", ".join(f"{shape.get(c, c)} AS {c}" for c in columns)}, batch_ts FROM sales_order),
s AS (SELECT * FROM f {newest}),
w AS (SELECT * FROM f WHERE batch_ts IN (SELECT window_hi FROM extract_runs WHERE status = 'committed') {newest}),
d AS (SELECT s.sales_order_id, s.batch_ts AS source_batch_ts, w.batch_ts AS warehouse_batch_ts,
             list_filter([{differs}], lambda x: x IS NOT NULL) AS differs
      FROM s LEFT JOIN w ON s.sales_order_id IS NOT DISTINCT FROM w.sales_order_id)
SELECT sales_order_id, CASE WHEN warehouse_batch_ts IS NULL THEN 'missing' ELSE 'outdated' END AS problem,
       CASE WHEN warehouse_batch_ts IS NOT NULL THEN differs END AS differs, source_batch_ts, warehouse_batch_ts
FROM d WHERE warehouse_batch_ts IS NULL OR len(differs) > 0
"""


WAREHOUSE_RECONCILIATION_SQL = _reconciliation_sql()
