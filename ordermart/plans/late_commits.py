"""Extraction that also catches rows which the source committed late, with an old stamp.

A plain cursor takes rows changed since the last extraction.  A long transaction at the
source stamps its rows when it starts and shows them when it commits, behind the cursor;
a plain extraction never sees them.  Here every extraction looks back over an overlap,
and the first one of each date looks at all rows.  What earlier extractions landed is
left out by its digest, so each image of a row is landed once:

    <raw>/<table>/...                    the landed rows, under their extraction's time
    <control>/landed_images/<table>/     digests of what each extraction landed

An extraction lands its rows, then records their digests and itself in one append.  One
that stops before that is run again and replaces its own files; one that is recorded is
skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.stamps import stamp
from ordermart.operators.sequence import previous_in_order
from ordermart.plans.pipeline import Zones
from ordermart.plans.shapes import changed_since
from ordermart.schemas import SALES_ORDER, SOURCE_TABLES
from ordermart.sources import raw_zone
from ordermart.sources.growing import GrowingTable

OVERLAP = dt.timedelta(days=2)

#: A row without a digest stands for the extraction itself, which may have landed nothing.
LANDED = T.StructType([T.StructField("landed_at", T.TimestampNTZType()), T.StructField("digest", T.BinaryType())])


def _change_ts() -> Column:
    """When a row last changed; null if it has neither stamp."""
    return F.greatest("created_at", "last_updated")


def _landed(spark: SparkSession, zones: Zones, table: str) -> GrowingTable:
    return GrowingTable(spark, f"{zones.control}/landed_images/{table}", LANDED)


def _image_columns(table: str) -> list[str]:
    return [f.name for f in SOURCE_TABLES[table].fields if f.name != "batch_ts"]


def _digest(table: str) -> Column:
    """SHA-256 of a row's image: all columns but batch_ts, nulls being equal to each other only."""
    texts = F.struct(*(F.col(c).cast("string").alias(c) for c in _image_columns(table)))
    return F.unhex(F.sha2(F.to_json(texts, {"ignoreNullFields": "false"}), 256))


def _schedule(times: DataFrame, last: dt.datetime | None) -> DataFrame:
    """`batch_ts, previous, daily, next_daily` of each extraction after `last`.

    `daily` marks the first extraction of a date; `next_daily` is that of the next date.
    """
    every = times.select("batch_ts").distinct()
    if last is not None:
        done = times.sparkSession.range(1).select(stamp(last).alias("batch_ts"))
        every = every.where(F.col("batch_ts") > stamp(last)).unionByName(done)
    day = F.to_date("batch_ts")
    runs = previous_in_order(every, [], ["batch_ts"], "batch_ts", "previous", bucket=day).withColumn("day", day)
    # a window over one row per date
    firsts = every.groupBy(day.alias("day")).agg(F.min("batch_ts").alias("first")) \
        .withColumn("next_daily", F.lead("first").over(Window.orderBy("day")))
    planned = runs.join(firsts, "day").select("batch_ts", "previous", (F.col("batch_ts") == F.col("first")).alias("daily"), "next_daily")
    return planned if last is None else planned.where(F.col("batch_ts") > stamp(last))


def extract(spark: SparkSession, rows: DataFrame, zones: Zones, times: DataFrame, table: str = "sales_order",
            overlap: dt.timedelta = OVERLAP) -> dt.datetime | None:
    """Run the extractions at `times` (batch_ts) that are later than all recorded ones, as one step.

    `rows` are the source's, each with the extraction that could first read it as its
    batch_ts.  A live run passes its own time and gives it to all rows.  Rows that were
    readable earlier, but not landed, count from the step's first extraction on.

    Returns the last extraction here that looked at all rows: what was readable by then
    needs no further look.
    """
    seen = _landed(spark, zones, table)
    last = seen.read().agg(F.max("landed_at")).first()[0]
    plan = _schedule(times, last)
    start, end, full = plan.agg(F.min("batch_ts"), F.max("batch_ts"), F.max(F.when(F.col("daily"), F.col("batch_ts")))).first()
    if start is None:
        return None
    readable = rows.where((F.col("batch_ts") <= stamp(end)) & changed_since(None if full else last - overlap))
    images = readable.groupBy(*_image_columns(table)).agg(F.greatest(F.min("batch_ts"), stamp(start)).alias("batch_ts"))
    new = images.withColumn("digest", _digest(table)).join(seen.read().where("digest IS NOT NULL"), "digest", "left_anti")
    # the plan has one row for each extraction, so it goes to the rows
    in_reach = F.col("daily") | (_change_ts() > F.col("previous") - F.lit(overlap))
    landing = new.join(F.broadcast(plan), "batch_ts").withColumn("batch_ts", F.when(in_reach, F.col("batch_ts")).otherwise(F.col("next_daily"))) \
        .where(F.col("batch_ts").isNotNull()).select(*SOURCE_TABLES[table].fieldNames())

    now = plan.select("batch_ts")
    if last is None or last.date() < start.date():
        raw_zone.land_days(landing, zones.raw, table, now)
    else:
        raw_zone.land_batches(landing, zones.raw, table)
    days = [f"{start.date() + dt.timedelta(days=i):%Y%m%d}" for i in range((end.date() - start.date()).days + 1)]
    # read back, so that the digests are those of the files, whatever the source shows by now
    landed = raw_zone.decode(raw_zone.read_raw(spark, zones.raw, table, days), table).join(F.broadcast(now), "batch_ts", "left_semi")
    digests = landed.select(F.col("batch_ts").alias("landed_at"), _digest(table).alias("digest"))
    seen.append(digests.unionByName(now.select(F.col("batch_ts").alias("landed_at"), F.lit(None).cast("binary").alias("digest"))))
    return full


def catch_up(spark: SparkSession, rows: DataFrame, zones: Zones, table: str = "sales_order",
             overlap: dt.timedelta = OVERLAP, step_days: int = 7) -> None:
    """Run an extraction at every batch_ts of `rows`, `step_days` whole dates at a time."""
    times = rows.select("batch_ts").distinct()
    first, last = times.agg(F.to_date(F.min("batch_ts")), F.to_date(F.max("batch_ts"))).first()
    while first is not None and first <= last:
        until = first + dt.timedelta(days=step_days)
        step = (F.col("batch_ts") >= F.lit(first).cast("timestamp_ntz")) & (F.col("batch_ts") < F.lit(until).cast("timestamp_ntz"))
        full = extract(spark, rows, zones, times.where(step), table, overlap)
        if full is not None:
            rows = rows.where(F.col("batch_ts") > stamp(full))
        first = until


def landed_images(spark: SparkSession, zones: Zones, table: str = "sales_order") -> DataFrame:
    """Every landed image, when it was landed, and whether a plain cursor would have missed it."""
    runs = _landed(spark, zones, table).read().where("digest IS NULL").select(F.col("landed_at").alias("batch_ts"))
    runs = previous_in_order(runs, [], ["batch_ts"], "batch_ts", "previous", bucket=F.to_date("batch_ts"))
    rows = raw_zone.decode(raw_zone.read_raw(spark, zones.raw, table), table).join(F.broadcast(runs), "batch_ts")
    return rows.select(*_image_columns(table), F.col("batch_ts").alias("landed_at"),
                       F.coalesce(_change_ts() <= F.col("previous"), F.lit(False)).alias("late"))


_COLUMNS = ", ".join(f.name for f in SALES_ORDER.fields if f.name != "batch_ts")

LATE_COMMITS_SQL = f"""
WITH runs AS (SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS previous,
                     run_at = min(run_at) OVER (PARTITION BY run_at::DATE) AS daily
              FROM (SELECT DISTINCT batch_ts AS run_at FROM sales_order)),
images AS (SELECT {_COLUMNS}, min(batch_ts) AS seen, greatest(created_at, last_updated) AS change_ts
           FROM sales_order GROUP BY ALL),
landed AS (SELECT i.*, CASE WHEN r.daily OR change_ts > r.previous - INTERVAL 2 DAY THEN seen
                            ELSE (SELECT min(n.run_at) FROM runs n WHERE n.daily AND n.run_at > i.seen) END AS landed_at
           FROM images i JOIN runs r ON r.run_at = i.seen WHERE change_ts IS NOT NULL)
SELECT {_COLUMNS}, landed_at, coalesce(change_ts <= previous, false) AS late
FROM landed JOIN runs ON run_at = landed_at
"""
