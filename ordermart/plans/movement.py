"""How the value of all orders moved from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.versions import latest_versions
from ordermart.plans.current import VALUE_TYPE, order_value


def sales_movement_by_day(sales_order: DataFrame) -> DataFrame:
    """Per landing day and currency: what new orders added, what revisions changed, and the closing value.

    An order's closing row of a day is compared with that of the last day it was
    landed; only the difference counts, so no day reads the orders of all days
    before it.  An order that changes currency leaves one and enters the other.
    """
    rows = sales_order.select("sales_order_id", "batch_ts", "last_updated", "currency_id",
                              F.coalesce(order_value(sales_order), F.lit(0)).cast("decimal(31,2)").alias("value"),
                              F.to_date("batch_ts").alias("batch_date"))
    closing = latest_versions(rows, ["sales_order_id", "batch_date"])
    by_day = Window.partitionBy("sales_order_id").orderBy("batch_date")
    before = F.lag(F.struct("currency_id", "value")).over(by_day)
    now = F.struct("currency_id", F.col("value").alias("moved"), F.col("before").isNull().alias("new"))
    left = F.struct("before.currency_id", (-F.col("before.value")).cast("decimal(31,2)").alias("moved"), F.lit(False).alias("new"))
    moves = closing.withColumn("before", before).select(
        "batch_date", F.inline(F.when(F.col("before").isNull(), F.array(now)).otherwise(F.array(now, left))))
    moved = moves.groupBy("batch_date", "currency_id").agg(
        F.sum("moved").alias("moved"), F.count_if("new").alias("new_orders"),
        F.sum(F.when(F.col("new"), F.col("moved"))).alias("new_value"))

    days = sales_order.select(F.to_date("batch_ts").alias("d")).distinct().agg(F.collect_list("d")).scalar()
    seen = sales_order.groupBy("currency_id").agg(F.min(F.to_date("batch_ts")).alias("since"))
    grid = seen.withColumn("days", days).select(
        "currency_id", F.explode(F.filter("days", lambda d: d >= F.col("since"))).alias("batch_date"))
    same = F.col("g.currency_id").eqNullSafe(F.col("m.currency_id")) & (F.col("g.batch_date") == F.col("m.batch_date"))
    zero = F.lit(0).cast(VALUE_TYPE)
    every = grid.alias("g").join(moved.alias("m"), same, "left").select(
        "g.batch_date", "g.currency_id", F.coalesce("new_orders", F.lit(0)).alias("new_orders"),
        F.coalesce("new_value", zero).alias("new_value"), F.coalesce("moved", zero).alias("moved"))
    total = F.sum("moved").over(Window.partitionBy("currency_id").orderBy("batch_date"))
    return every.select("batch_date", "currency_id", "new_orders", F.col("new_value").cast(VALUE_TYPE).alias("new_value"),
                        (F.col("moved") - F.col("new_value")).cast(VALUE_TYPE).alias("revised_value"),
                        total.cast(VALUE_TYPE).alias("closing_value"))


SALES_MOVEMENT_BY_DAY_SQL = """
WITH days AS (SELECT DISTINCT CAST(batch_ts AS DATE) AS day FROM sales_order),
r AS (SELECT *, coalesce(units_sold * unit_price, 0) AS value, CAST(batch_ts AS DATE) AS landed,
             min(CAST(batch_ts AS DATE)) OVER (PARTITION BY sales_order_id) AS first_day FROM sales_order),
cur AS (SELECT day, r.* FROM days JOIN r ON landed <= day
        QUALIFY row_number() OVER (PARTITION BY day, sales_order_id ORDER BY batch_ts DESC, last_updated DESC NULLS LAST,
                                   currency_id DESC NULLS LAST, value DESC) = 1),
grid AS (SELECT day, currency_id FROM days JOIN (SELECT currency_id, min(landed) AS since FROM r GROUP BY 1) ON since <= day),
c AS (SELECT g.day, g.currency_id, count(sales_order_id) FILTER (first_day = g.day) AS new_orders,
             coalesce(sum(value) FILTER (first_day = g.day), 0) AS new_value, coalesce(sum(value), 0) AS closing
      FROM grid g LEFT JOIN cur ON cur.day = g.day AND cur.currency_id IS NOT DISTINCT FROM g.currency_id GROUP BY 1, 2)
SELECT day AS batch_date, currency_id, new_orders, new_value,
       closing - coalesce(lag(closing) OVER (PARTITION BY currency_id ORDER BY day), 0) - new_value AS revised_value,
       closing AS closing_value
FROM c
"""
