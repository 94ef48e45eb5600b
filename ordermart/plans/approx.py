"""Approximate counts, quantiles, heavy hitters and a reproducible audit sample.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are merged map-side, so a large group costs a fixed-size
sketch per task rather than a shuffle of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.current import current_orders

# Relative standard deviation of the distinct-count sketches.  The reports
# promise 5% and 2% relative error; these keep that bound beyond four sigma.
COUNTERPARTIES_RSD = 0.01
ORDERS_RSD = 0.005
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_counterparties_by_month(sales_order: DataFrame,
                                            rsd: float = COUNTERPARTIES_RSD) -> DataFrame:
    rows = sales_order.where(F.col("created_at").isNotNull())
    return rows.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.approx_count_distinct("counterparty_id", rsd).alias("counterparties"))


APPROX_DISTINCT_COUNTERPARTIES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
       count(DISTINCT counterparty_id) AS counterparties
FROM sales_order WHERE created_at IS NOT NULL GROUP BY 1
"""


def approx_distinct_orders_per_day(sales_order: DataFrame, rsd: float = ORDERS_RSD) -> DataFrame:
    return sales_order.groupBy(F.to_date("batch_ts").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("sales_order_id", rsd).alias("orders"))


APPROX_DISTINCT_ORDERS_PER_DAY_SQL = """
SELECT CAST(batch_ts AS DATE) AS batch_date, count(*) AS rows,
       count(DISTINCT sales_order_id) AS orders
FROM sales_order GROUP BY 1
"""


def approx_unit_price_quantiles(sales_order: DataFrame,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    cur = current_orders(sales_order, "currency_id", "unit_price").where(F.col("unit_price").isNotNull())
    q = F.percentile_approx("unit_price", list(QUANTILES), accuracy)
    return cur.groupBy("currency_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")) \
        .select("currency_id", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))


def approx_heavy_hitter_designs(sales_order: DataFrame,
                                share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Designs holding more than `share` of all order rows, with their row counts.

    Counting per design combines map-side, so the shuffle carries one partial
    count per design and task; the total is a scalar subquery.  The counts are
    exact, which is within any error the report allows.
    """
    total = sales_order.select(F.count(F.lit(1))).scalar()
    counts = sales_order.where(F.col("design_id").isNotNull()).groupBy("design_id").agg(
        F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") > F.lit(share) * total)


APPROX_HEAVY_HITTER_DESIGNS_SQL = """
SELECT design_id, count(*) AS est_rows FROM sales_order WHERE design_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 0.01 * (SELECT count(*) FROM sales_order)
"""

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240901


def sample_orders_for_audit(sales_order: DataFrame, fraction: float = SAMPLE_FRACTION,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible Bernoulli sample of current orders, independent per order.

    Each order is kept when a seeded hash of its id falls below the fraction,
    so the sample depends only on the seed and the ids, not on partitioning or
    task retries, and every currency is sampled at the same rate.
    """
    cur = current_orders(sales_order, "currency_id", "units_sold", "unit_price", "batch_ts")
    draw = F.pmod(F.xxhash64(F.col("sales_order_id"), F.lit(seed)), F.lit(1_000_000))
    return cur.where(draw < F.lit(int(round(fraction * 1_000_000)))).select(
        "sales_order_id", "currency_id", "units_sold", "unit_price", "batch_ts")
