"""Looking up the time interval that contains a timestamp.

Spark has no interval join, so the timeline is cut into fixed buckets: each
interval is listed once per bucket it overlaps and each row carries the bucket
of its timestamp.  The equi-join on the bucket is an ordinary shuffle (or, when
AQE measures the interval side as small, broadcast) join, and the exact range
test is a filter on its output.  An open end is clipped to the rows' own
earliest or latest timestamp, taken as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def bucket_of(ts: Column, unit: str = "HOUR") -> Column:
    """Whole `unit`s since 1970 (monotonic in ts, independent of the session time zone)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff(unit, epoch, ts)


def assign_interval(rows: DataFrame, ts: str, intervals: DataFrame, start: str, end: str,
                    *, start_inclusive: bool = False, end_inclusive: bool = True,
                    unit: str = "HOUR", how: str = "inner") -> DataFrame:
    """Join each row to the interval(s) of `intervals` that contain `rows[ts]`.

    Intervals are (start, end] by default; a null start means from the
    beginning and a null end means without end.  Interval columns keep their
    names, so callers should pick and rename them first.  With how="left",
    rows inside no interval are kept with nulls.
    """
    lowest = rows.select(F.min(ts)).scalar()
    highest = rows.select(F.max(ts)).scalar()
    lo = F.coalesce(F.col(start), lowest)
    hi = F.coalesce(F.col(end), highest)
    spread = intervals.withColumn(
        "_ibkt", F.explode(F.sequence(bucket_of(lo, unit), bucket_of(hi, unit))))
    spread = spread.where(F.col(start).isNull() | F.col(end).isNull() | (F.col(start) <= F.col(end)))
    keyed = rows.withColumn("_rbkt", bucket_of(F.col(ts), unit))
    after_start = (F.col(ts) >= F.col(start)) if start_inclusive else (F.col(ts) > F.col(start))
    before_end = (F.col(ts) <= F.col(end)) if end_inclusive else (F.col(ts) < F.col(end))
    cond = (F.col("_rbkt") == F.col("_ibkt")) \
        & (F.col(start).isNull() | after_start) & (F.col(end).isNull() | before_end)
    return keyed.join(spread, cond, how).drop("_rbkt", "_ibkt")
