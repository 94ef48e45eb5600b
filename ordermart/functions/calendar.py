"""The calendar dimension, generated by Spark from a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import DIM_DATE

FIRST_CALENDAR_DAY = dt.date(2020, 1, 1)
INITIAL_YEARS_AHEAD = 15
EXTENDED_YEARS_AHEAD = 50
# Extend when at most 14 x 365 whole days are left, counted from some moment of
# `today`; in plain dates that is a difference of at most 5111 days.
EXTEND_WHEN_DAYS_LEFT = 14 * 365 + 1


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from start to end, both included; none if end < start.

    day_of_week runs Monday 1 to Sunday 7; day_name and month_name are the full
    English names.  The days come from spark.range, so the rows are generated in
    parallel rather than on the driver.
    """
    days = max((end - start).days + 1, 0)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("date_id")).select(
        F.col("date_id"),
        F.year("date_id").alias("year"),
        F.month("date_id").alias("month"),
        F.dayofmonth("date_id").alias("day"),
        (F.weekday("date_id") + 1).alias("day_of_week"),
        F.date_format("date_id", "EEEE").alias("day_name"),
        F.date_format("date_id", "MMMM").alias("month_name"),
        F.quarter("date_id").alias("quarter"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in DIM_DATE.fields])


def add_years(day: dt.date, years: int) -> dt.date:
    try:
        return day.replace(year=day.year + years)
    except ValueError:  # 29 February in a non-leap target year
        return day.replace(year=day.year + years, day=28)


def calendar_extension(horizon: dt.date | None, today: dt.date,
                       start: dt.date = FIRST_CALENDAR_DAY) -> tuple[dt.date, dt.date] | None:
    """The range of days to add to a calendar that ends at `horizon`.

    No calendar yet: start to today + 15 years.  At most 14 x 365 whole days
    left: the day after the old end to today + 50 years.  Otherwise nothing.
    """
    if horizon is None:
        return start, add_years(today, INITIAL_YEARS_AHEAD)
    if (horizon - today).days <= EXTEND_WHEN_DAYS_LEFT:
        return horizon + dt.timedelta(days=1), add_years(today, EXTENDED_YEARS_AHEAD)
    return None
