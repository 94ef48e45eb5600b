"""Neighbours and islands along a time order, without putting a group in one task.

Window functions partition by their group, so a group holding a third of all
rows (one of three pipeline stages, one busy key) would run in a single task.
These helpers partition by the group *and* a time bucket, work inside each
bucket, and pass only one summary row per bucket across bucket borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column | None:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def _neighbour(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
               value: str, out: str, bucket: Column, direction: str,
               with_flag: str | None) -> DataFrame:
    partition_by = list(partition_by)
    order_by = list(order_by)
    b = df.withColumn("_bkt", bucket)
    asc = [F.col(c).asc_nulls_first() for c in order_by]
    w = Window.partitionBy(*partition_by, "_bkt").orderBy(*asc)
    shift = F.lead if direction == "next" else F.lag
    b = b.withColumn("_near", shift(F.col(value)).over(w)) \
         .withColumn("_inside", shift(F.lit(True)).over(w).isNotNull())
    # The edge row of each bucket (first for "next", last for "prev").
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)],
                      F.col(value).alias("v"))
    edge = F.min(packed) if direction == "next" else F.max(packed)
    summary = b.groupBy(*partition_by, "_bkt").agg(edge.alias("_edge"))
    wb = Window.partitionBy(*partition_by).orderBy("_bkt")
    summary = summary.select(*partition_by, "_bkt",
                             shift(F.col("_edge.v")).over(wb).alias("_across"),
                             shift(F.lit(True)).over(wb).isNotNull().alias("_has_across"))
    s = summary.alias("_s")
    joined = b.alias("_b").join(s, _null_safe_on(b.alias("_b"), s, [*partition_by, "_bkt"]), "left")
    result = joined.select(
        *[F.col(f"_b.{c}") for c in df.columns],
        F.when(F.col("_b._inside"), F.col("_b._near")).otherwise(F.col("_s._across")).alias(out),
        (F.col("_b._inside") | F.coalesce(F.col("_s._has_across"), F.lit(False))).alias("_flag"))
    if with_flag:
        return result.withColumnRenamed("_flag", with_flag)
    return result.drop("_flag")


def next_in_order(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                  value: str, out: str, bucket: Column,
                  with_flag: str | None = None) -> DataFrame:
    """Add `out`, the `value` of the next row of the group in `order_by` order.

    `bucket` must be non-decreasing in the order (e.g. the date of the leading
    timestamp).  `with_flag` names an optional boolean column that is true when
    a next row exists.
    """
    return _neighbour(df, partition_by, order_by, value, out, bucket, "next", with_flag)


def previous_in_order(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                      value: str, out: str, bucket: Column,
                      with_flag: str | None = None) -> DataFrame:
    """Add `out`, the `value` of the previous row of the group in `order_by` order."""
    return _neighbour(df, partition_by, order_by, value, out, bucket, "prev", with_flag)


def last_start_at_or_before(df: DataFrame, partition_by: Sequence[str], ts: str,
                            is_start: str | Column, out: str, bucket: Column) -> DataFrame:
    """Add `out`, the `ts` of the latest row at or before this one flagged as a start.

    This is the island id of gaps-and-islands problems.  Within a bucket it is a
    running max; a bucket with no start inherits the latest start of the earlier
    buckets through a per-bucket summary.
    """
    partition_by = list(partition_by)
    flag = F.col(is_start) if isinstance(is_start, str) else is_start
    b = df.withColumn("_bkt", bucket).withColumn("_start_ts", F.when(flag, F.col(ts)))
    w = Window.partitionBy(*partition_by, "_bkt").orderBy(F.col(ts))
    b = b.withColumn("_local", F.max("_start_ts").over(w))
    summary = b.groupBy(*partition_by, "_bkt").agg(F.max("_start_ts").alias("_bmax"))
    earlier = Window.partitionBy(*partition_by).orderBy("_bkt") \
        .rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*partition_by, "_bkt", F.max("_bmax").over(earlier).alias("_carry"))
    s = summary.alias("_s")
    joined = b.alias("_b").join(s, _null_safe_on(b.alias("_b"), s, [*partition_by, "_bkt"]), "left")
    return joined.select(*[F.col(f"_b.{c}") for c in df.columns],
                         F.coalesce(F.col("_b._local"), F.col("_s._carry")).alias(out))


def running_total(df: DataFrame, partition_by: Sequence[str], order_by: str, value: str,
                  out: str, bucket: Column) -> DataFrame:
    """Add `out`, the sum of `value` over the group's rows up to this one in `order_by` order.

    Rows with equal `order_by` values are summed together.  Each bucket sums
    its own rows; the totals of earlier buckets are carried in through one
    summary row per bucket.
    """
    partition_by = list(partition_by)
    b = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(*partition_by, "_bkt").orderBy(F.col(order_by))
    b = b.withColumn("_local", F.sum(value).over(w))
    summary = b.groupBy(*partition_by, "_bkt").agg(F.sum(value).alias("_btotal"))
    earlier = Window.partitionBy(*partition_by).orderBy("_bkt") \
        .rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*partition_by, "_bkt", F.sum("_btotal").over(earlier).alias("_carry"))
    s = summary.alias("_s")
    joined = b.alias("_b").join(s, _null_safe_on(b.alias("_b"), s, [*partition_by, "_bkt"]), "left")
    return joined.select(*[F.col(f"_b.{c}") for c in df.columns],
                         (F.col("_b._local") + F.coalesce(F.col("_s._carry"), F.lit(0))).alias(out))
