"""Alarm events over a log that arrives in pieces, late lines and restarts included."""

import datetime as dt

from ordermart.plans import monitoring
from ordermart.schemas import STAGE_LOG
from ordermart.session import run_folder
from ordermart.streaming import alarm_events, jobs
from tests.conftest import assert_same
from ordermart.sources.tables import read_table
from pyspark.sql import functions as F


def at(minute):
    return dt.datetime(2024, 9, 1, 10) + dt.timedelta(minutes=minute)


def test_events_follow_the_log(spark):
    root = run_folder(spark, "alarm_events")

    def arrive(*lines):
        spark.createDataFrame([(at(m), stage, text) for m, stage, text in lines], STAGE_LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")
        alarm_events.stream_alarm_events(jobs.log_stream(spark, f"{root}/log"), f"{root}/out", f"{root}/ckpt", {"availableNow": True}).awaitTermination()
        return sorted(((r.event_ts - at(0)).seconds // 60, r.stage, r.state, r.error_count) for r in alarm_events.read_alarm_events(spark, f"{root}/out").collect())

    first = [(0, "load", "ALARM", 2)]
    assert arrive((1, "load", "ERROR"), (2, "load", "Failed"), (9, "load", "error")) == first
    # another stage's line shows that the quiet period has passed
    quiet = first + [(10, "load", "OK", 2)]
    assert arrive((10, "extract", "fine")) == quiet
    # a late error joins the episode: the quiet event moves
    assert arrive((7, "load", "Exception"), (15, "extract", "fine")) == first + [(15, "load", "OK", 3)]
    stored = spark.read.parquet(f"{root}/out/events/changes")
    assert stored.count() == 4 and stored.where("withdrawn").count() == 1


def test_events_match_the_rule_stated_in_sql(spark, small):
    log = read_table(spark, small, "stage_log")
    periods = log.groupBy("stage", F.window("ts", "5 minutes").alias("w")).agg(
        F.count_if(monitoring.is_error_line(F.col("message"))).alias("error_count"), F.max("ts").alias("last_ts")) \
        .select("stage", F.col("w.start").alias("window_start"), "error_count", "last_ts")
    assert_same(monitoring.alarm_events(periods), small, monitoring.ALARM_EVENTS_SQL)
