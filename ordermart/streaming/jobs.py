"""Streaming jobs over landed batches and the stage log.

Every job reads files as they arrive (the raw zone, the stage log, or the
extraction commit log), keeps its progress and any state in a checkpoint
folder, and writes to a sink that tolerates a micro-batch being run again.
`trigger` is passed to DataStreamWriter.trigger: {"processingTime": "5
minutes"} to run continuously, {"availableNow": True} to drain what has
arrived and stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators.star import fact_sales_order
from ordermart.plans import pipeline
from ordermart.plans.monitoring import ALARM_PERIOD, error_log_filter
from ordermart.plans.shapes import changed_since
from ordermart.plans.upsert import COMPACT_EVERY, CurrentTable
from ordermart.schemas import SALES_ORDER, SOURCE_TABLES, STAFF, STAGE_LOG
from ordermart.session import size_listing_to_cluster
from ordermart.sources import raw_zone

FIVE_MINUTES = {"processingTime": "5 minutes"}


def raw_stream(spark: SparkSession, raw_root: str, table: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's landed change sets as a stream, decoded to source types."""
    size_listing_to_cluster(spark)
    reader = spark.readStream.schema(raw_zone.raw_schema(table)).option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return raw_zone.decode(reader.json(f"{raw_root}/{table}"), table)


def log_stream(spark: SparkSession, log_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage-log lines (ts, stage, message) as they arrive in Parquet files."""
    reader = spark.readStream.schema(STAGE_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(log_root)


def _start(writer, checkpoint: str, trigger: dict) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def stream_changed_orders(source: DataFrame, lo: dt.datetime, out: str, checkpoint: str,
                          trigger: dict = FIVE_MINUTES) -> StreamingQuery:
    """Append every arriving order row changed after `lo` to a Parquet sink.

    The file sink records each micro-batch in its own log, so a restart from
    the checkpoint neither loses nor repeats rows.
    """
    rows = source.where(changed_since(lo)).select(*[f.name for f in SALES_ORDER.fields])
    return _start(rows.writeStream.format("parquet").outputMode("append").option("path", out),
                  checkpoint, trigger)


def stream_error_log_filter(source: DataFrame, out: str, checkpoint: str,
                            trigger: dict = FIVE_MINUTES) -> StreamingQuery:
    """Append arriving error lines to a Parquet sink (exactly once across restarts)."""
    return _start(error_log_filter(source).writeStream.format("parquet").outputMode("append")
                  .option("path", out), checkpoint, trigger)


def stream_error_alarms(source: DataFrame, out: str, checkpoint: str,
                        lateness: str | None = None, trigger: dict = FIVE_MINUTES) -> StreamingQuery:
    """Per-stage five-minute error counts, published as they change.

    Lines are counted in the window of their own ts, however late they arrive;
    the state holds one row per stage and five-minute period, so it grows with
    time, not with log volume.  With `lateness` a watermark closes a window that
    long after the latest ts seen, and drops lines that come later.  Counts are
    emitted in update mode and appended with their micro-batch id; a window's
    current count is its latest emission (see read_alarm_counts).
    """
    errors = error_log_filter(source).withColumn("event_ts", F.col("ts").cast("timestamp"))
    if lateness:
        errors = errors.withWatermark("event_ts", lateness)
    counts = errors \
        .groupBy("stage", F.window("event_ts", ALARM_PERIOD).alias("w")) \
        .agg(F.count(F.lit(1)).alias("error_count")) \
        .select("stage", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "error_count")

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(out)

    return _start(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint, trigger)


def read_alarm_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current count of every (stage, window_start): its latest emission."""
    emitted = spark.read.parquet(out)
    latest = emitted.groupBy("stage", "window_start").agg(
        F.max_by("error_count", "epoch").alias("error_count"))
    return latest.select("stage", "window_start", "error_count")


def stream_fact_upsert(source: DataFrame, table_root: str, checkpoint: str,
                       trigger: dict = FIVE_MINUTES, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Merge every micro-batch of order rows into a current-state table.

    The merge is keyed by order and filed under the micro-batch id, so a
    micro-batch run again after a restart produces the same table.
    """
    spark = source.sparkSession
    table = CurrentTable(spark, table_root, "sales_order_id", SALES_ORDER, compact_every)

    def merge(batch: DataFrame, epoch: int) -> None:
        table.merge(batch, epoch)

    return _start(source.writeStream.foreachBatch(merge), checkpoint, trigger)


def read_current_fact(spark: SparkSession, table_root: str) -> DataFrame:
    table = CurrentTable(spark, table_root, "sales_order_id", SALES_ORDER)
    return fact_sales_order(table.read().drop("batch_ts"))


def stream_dim_snapshot(source: DataFrame, out: str, checkpoint: str,
                        trigger: dict = FIVE_MINUTES) -> StreamingQuery:
    """Latest version of every staff member, kept as streaming state per key.

    A streaming grouped max over (batch_ts, last_updated, ...) keeps one state
    row per staff_id in the checkpoint's state store and emits a key whenever
    its latest version changes; emissions are appended with their micro-batch
    id and the newest emission per key is the snapshot.
    """
    cols = [f.name for f in STAFF.fields]
    order = ["batch_ts", "last_updated"]
    rest = [c for c in cols if c not in order and c != "staff_id"]
    packed = F.struct(*[F.col(c).alias(c) for c in order + rest])
    latest = source.groupBy("staff_id").agg(F.max(packed).alias("v")) \
        .select("staff_id", *[F.col(f"v.{c}").alias(c) for c in order + rest]).select(*cols)

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(out)

    return _start(latest.writeStream.outputMode("update").foreachBatch(publish), checkpoint, trigger)


def read_dim_snapshot(spark: SparkSession, out: str) -> DataFrame:
    cols = [f.name for f in STAFF.fields]
    emitted = spark.read.parquet(out)
    packed = F.struct(F.col("epoch"), *[F.col(c) for c in cols if c != "staff_id"])
    return emitted.groupBy("staff_id").agg(F.max(packed).alias("v")) \
        .select("staff_id", *[F.col(f"v.{c}").alias(c) for c in cols if c != "staff_id"]) \
        .select(*cols)


def commit_log_stream(spark: SparkSession, control: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Committed extraction runs as they are recorded."""
    reader = spark.readStream.schema(pipeline.CONTROL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{control}/runs").where(F.col("status") == "committed")


def stream_star_refresh(spark: SparkSession, zones: pipeline.Zones, checkpoint: str,
                        trigger: dict = FIVE_MINUTES,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the warehouse current as extraction runs commit.

    The stream follows the commit log rather than the raw files, so a
    micro-batch only ever sees batches whose seven tables have all landed.
    Each micro-batch reads those batches' folders from the raw zone and loads
    what has changed in them.  A batch committed again, or a micro-batch run
    again after a restart, therefore adds nothing twice.
    """
    commits = commit_log_stream(spark, zones.control, max_files_per_trigger)

    def refresh(batch: DataFrame, epoch: int) -> None:
        named = batch.select(F.col("window_hi").alias("batch_ts")).distinct()
        stamps = [r.batch_ts for r in named.collect()]  # one row per run that committed since the last micro-batch
        if stamps:
            landed = {t: raw_zone.decode(raw_zone.read_batches(spark, zones.raw, t, stamps), t) for t in SOURCE_TABLES}
            pipeline.run_batches(spark, landed, zones, step=None, batches=named)

    return _start(commits.writeStream.foreachBatch(refresh), checkpoint, trigger)
