"""Alarms as events: one when a stage starts to alarm, one when it is quiet again.

Lines may arrive in any order and count at their own time, so a late one can add, move
or withdraw an event.  The stream keeps a count per stage and five-minute period.  Each
micro-batch stores the periods that it changed, derives the events anew from all periods
(a few hundred a day, however long the log), and publishes only what differs:

    <root>/periods/   counts per stage and period
    <root>/events/    published events; a withdrawn one is marked, not removed

A micro-batch is done once its events are stored.  Run again after a restart, one that
was done publishes nothing, and one that was not publishes the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.plans.monitoring import ALARM_PERIOD, alarm_events, is_error_line
from ordermart.plans.upsert import CurrentTable
from ordermart.sources.files import finished_folders
from ordermart.streaming.jobs import FIVE_MINUTES

EVENT = ("stage", "event_ts", "state")


def _table(spark: SparkSession, root: str, name: str, columns: str) -> CurrentTable:
    """A table of the newest row per id: the one that the latest micro-batch wrote."""
    from pyspark.sql.types import StructType
    return CurrentTable(spark, f"{root}/{name}", "id", StructType.fromDDL(f"id string, epoch long, {columns}"))


def _periods(spark: SparkSession, root: str) -> CurrentTable:
    return _table(spark, root, "periods", "stage string, window_start timestamp_ntz, error_count long, last_ts timestamp_ntz")


def _events(spark: SparkSession, root: str) -> CurrentTable:
    return _table(spark, root, "events", "stage string, event_ts timestamp_ntz, state string, error_count long, withdrawn boolean")


def _numbered(rows: DataFrame, epoch: int, *key: str) -> DataFrame:
    return rows.withColumn("id", F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in key)))).withColumn("epoch", F.lit(epoch))


def stream_alarm_events(source: DataFrame, root: str, checkpoint: str, trigger: dict = FIVE_MINUTES) -> StreamingQuery:
    """Follow the stage log `source` and publish events under `root` (see `read_alarm_events`)."""
    spark = source.sparkSession
    counts = source.groupBy("stage", F.window("ts", ALARM_PERIOD).alias("w")) \
        .agg(F.count_if(is_error_line(F.col("message"))).alias("error_count"), F.max("ts").alias("last_ts")) \
        .select("stage", F.col("w.start").alias("window_start"), "error_count", "last_ts")

    def publish(batch: DataFrame, epoch: int) -> None:
        if finished_folders(spark, f"{root}/events/changes/step={epoch}"):
            return
        periods, events = _periods(spark, root), _events(spark, root)
        periods.merge(_numbered(batch, epoch, "stage", "window_start"), epoch)
        now = alarm_events(periods.read()).withColumn("withdrawn", F.lit(False))
        before = events.read().where("NOT withdrawn").select(*EVENT, "error_count", "withdrawn")
        gone = before.join(now, list(EVENT), "left_anti").withColumn("withdrawn", F.lit(True))
        events.merge(_numbered(now.exceptAll(before).unionByName(gone), epoch, *EVENT), epoch)

    return counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_alarm_events(spark: SparkSession, root: str) -> DataFrame:
    """`stage, event_ts, state, error_count` of all events that stand."""
    return _events(spark, root).read().where("NOT withdrawn").select(*EVENT, "error_count")
