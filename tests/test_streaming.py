"""Streaming jobs on small inputs written in arrival order, compared with their batch jobs."""

import datetime as dt
import os
import tempfile

import pytest

from ordermart.plans.monitoring import error_alarms, error_log_filter
from ordermart.plans.shapes import changed_rows
from ordermart.schemas import SALES_ORDER, STAFF, STAGE_LOG
from ordermart.sources import raw_zone
from ordermart.streaming import jobs as streams
from tests.conftest import rows_of

DRAIN = {"availableNow": True}
T0 = dt.datetime(2024, 9, 1)


def t(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _orders(spark, rows):
    return spark.createDataFrame(rows, SALES_ORDER)


def _order(oid, created, updated, batch, units=1):
    return (oid, created, updated, 1, 2, 3, units, None, 1, "2024-09-02", "TBC", 4, batch)


def test_changed_orders_survive_a_restart(spark):
    root = tempfile.mkdtemp()
    first = [_order(1, t(-100), t(5), t(10)), _order(2, t(-100), None, t(10)),
             _order(3, None, None, t(10)), _order(1, t(-100), t(5), t(10))]   # exact repeat
    second = [_order(4, t(12), t(12), t(20)), _order(2, t(-100), t(15), t(20))]
    lo = t(0)
    for wave in (first, second):
        raw_zone.land_batches(_orders(spark, wave), f"{root}/raw", "sales_order")
        streams.stream_changed_orders(streams.raw_stream(spark, f"{root}/raw", "sales_order", 1),
                                      lo, f"{root}/out", f"{root}/ckpt", DRAIN).awaitTermination()
    got = spark.read.schema(SALES_ORDER).parquet(f"{root}/out")
    want = changed_rows(_orders(spark, first + second), lo)
    assert rows_of(got) == rows_of(want)


def test_fact_upsert_stream_equals_current_orders(spark):
    root = tempfile.mkdtemp()
    waves = [[_order(1, t(0), t(1), t(10), 5), _order(2, t(0), None, t(10), 6)],
             [_order(1, t(0), t(2), t(20), 7), _order(2, t(0), t(3), t(15), 8)],
             [_order(1, t(0), t(1), t(30), 9)]]          # older stamp, later batch: wins
    for wave in waves:
        raw_zone.land_batches(_orders(spark, wave), f"{root}/raw", "sales_order")
        streams.stream_fact_upsert(streams.raw_stream(spark, f"{root}/raw", "sales_order"),
                                   f"{root}/table", f"{root}/ckpt", DRAIN, compact_every=2).awaitTermination()
    got = {r.sales_order_id: r.units_sold for r in streams.read_current_fact(spark, f"{root}/table").collect()}
    assert got == {1: 9, 2: 8}


@pytest.mark.parametrize("compact_every", [1, 2, 100])
def test_upsert_merge_is_idempotent(spark, compact_every):
    from ordermart.plans.upsert import CurrentTable
    root = tempfile.mkdtemp()
    table = CurrentTable(spark, root, "sales_order_id", SALES_ORDER, compact_every)
    assert table.read().count() == 0
    batch = _orders(spark, [_order(1, t(0), t(1), t(10)), _order(2, t(0), t(1), t(10))])
    table.merge(batch, 0)
    table.merge(_orders(spark, [_order(1, t(0), t(2), t(20), 3)]), 1)
    table.merge(_orders(spark, [_order(1, t(0), t(2), t(20), 3)]), 1)   # step run again
    got = sorted((r.sales_order_id, r.units_sold) for r in table.read().collect())
    assert got == [(1, 3), (2, 1)]
    table.merge(batch, 0)                                               # an old step run again
    table.merge(_orders(spark, [_order(3, t(0), t(1), t(30), 4)]), 2)
    got = sorted((r.sales_order_id, r.units_sold) for r in table.read().collect())
    assert got == [(1, 3), (2, 1), (3, 4)]


def test_a_small_merge_writes_only_its_own_rows(spark):
    from ordermart.plans.upsert import CurrentTable
    root = tempfile.mkdtemp()
    table = CurrentTable(spark, root, "sales_order_id", SALES_ORDER)
    table.merge(_orders(spark, [_order(i, t(0), t(1), t(10)) for i in range(50)]), 0)
    table.merge(_orders(spark, [_order(7, t(0), t(2), t(20), 3)]), 1)
    assert spark.read.parquet(f"{root}/changes/step=1").count() == 1 and table.read().count() == 50
    assert not os.path.exists(f"{root}/bases")


def _write_log_chunk(spark, folder, idx, rows):
    path = f"{folder}/chunk{idx:03d}"
    spark.createDataFrame(rows, STAGE_LOG).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (1_700_000_000 + idx, 1_700_000_000 + idx))
    return path


def test_error_alarm_stream_counts_late_lines_in_their_own_window(spark):
    root = tempfile.mkdtemp()
    arrivals = f"{root}/arrivals"
    chunks = [
        [(t(1), "extract", "ERROR one"), (t(2), "load", "INFO fine"), (t(6), "extract", "Failed x")],
        [(t(40), "extract", "Exception\nTraceback"), (t(3), "extract", "ERROR late by 37 min")],
        [(t(95), "load", "error lower case"), (t(44), "extract", "ERROR late again"),
         (t(50), "transform", "FAILED_CHECKS only")],
    ]
    everything = [r for c in chunks for r in c]
    for i, rows in enumerate(chunks):
        os.makedirs(arrivals, exist_ok=True)
        src = _write_log_chunk(spark, f"{root}/staging", i, rows)
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), f"{arrivals}/c{i:03d}-{name}")
        streams.stream_error_alarms(streams.log_stream(spark, arrivals, 1), f"{root}/out",
                                    f"{root}/ckpt", lateness="1 hour", trigger=DRAIN).awaitTermination()
    got = streams.read_alarm_counts(spark, f"{root}/out")
    want = error_alarms(spark.createDataFrame(everything, STAGE_LOG))
    assert rows_of(got) == rows_of(want)
    filtered = error_log_filter(spark.createDataFrame(everything, STAGE_LOG))
    assert {r.message for r in filtered.collect()} == {
        "ERROR one", "Failed x", "Exception\nTraceback", "ERROR late by 37 min", "ERROR late again"}


def test_staff_snapshot_stream_keeps_latest_per_key(spark):
    root = tempfile.mkdtemp()
    waves = [[(1, "A", "B", 1, "a@x", t(0), t(1), t(10)), (2, "C", "D", 2, None, t(0), None, t(10))],
             [(1, "A", "B", 3, "a@x", t(0), t(5), t(20)), (2, "C", "D", 9, None, t(0), t(1), t(10))]]
    for wave in waves:
        raw_zone.land_batches(spark.createDataFrame(wave, STAFF), f"{root}/raw", "staff")
        streams.stream_dim_snapshot(streams.raw_stream(spark, f"{root}/raw", "staff"),
                                    f"{root}/out", f"{root}/ckpt", DRAIN).awaitTermination()
    got = {r.staff_id: r.department_id for r in streams.read_dim_snapshot(spark, f"{root}/out").collect()}
    assert got == {1: 3, 2: 9}


def test_star_refresh_stream_follows_commits_and_matches_batch_run(spark):
    from ordermart.plans import pipeline
    from ordermart.schemas import (ADDRESS, COUNTERPARTY, CURRENCY, DEPARTMENT, DESIGN,
                                   SOURCE_TABLES, STAR_TABLES)
    from ordermart.sources import warehouse
    b1, b2, b3 = t(0), t(5), t(10)
    stamp = t(-60)
    tables = {
        "sales_order": _orders(spark, [_order(1, stamp, stamp, b1), _order(2, stamp, None, b2),
                                       _order(1, stamp, t(7), b3)]),
        "staff": spark.createDataFrame([(1, "A", "B", 1, None, stamp, stamp, b1),
                                        (2, "C", "D", 1, None, stamp, stamp, b1)], STAFF),
        "department": spark.createDataFrame([(1, "Sales", "Leeds", None, stamp, stamp, b1),
                                             (1, "Sales UK", "Leeds", None, stamp, t(8), b3)],
                                            DEPARTMENT),
        "counterparty": spark.createDataFrame([(5, "Acme", 9, None, None, stamp, stamp, b2)],
                                              COUNTERPARTY),
        "address": spark.createDataFrame([(9, "1 Road", None, None, "York", "01", "UK", "0", stamp,
                                           stamp, b1)], ADDRESS),
        "design": spark.createDataFrame([], DESIGN),
        "currency": spark.createDataFrame([(1, "gbp", stamp, stamp, b1)], CURRENCY),
    }
    streamed = pipeline.Zones.under(tempfile.mkdtemp())
    for name, df in tables.items():
        raw_zone.land_batches(df, streamed.raw, name)
    for run_id, batch in enumerate((b1, b2, b3), start=1):
        pipeline.record_run(spark, streamed.control, run_id, None, batch, "committed", [])
        if run_id in (2, 3):
            streams.stream_star_refresh(spark, streamed, f"{streamed.state}/ckpt", DRAIN) \
                .awaitTermination()
    batch_run = pipeline.Zones.under(tempfile.mkdtemp())
    pipeline.run_batches(spark, tables, batch_run)
    names = list(STAR_TABLES)
    got = {r.table_name: r.row_count for r in warehouse.row_counts(spark, streamed.warehouse, names).collect()}
    want = {r.table_name: r.row_count for r in warehouse.row_counts(spark, batch_run.warehouse, names).collect()}
    assert got == want
    assert got["dim_staff"] == 4 and got["fact_sales_order"] == 3
    assert set(SOURCE_TABLES) == set(tables)


def test_error_alarm_stream_without_watermark_counts_any_arrival_order(spark):
    root = tempfile.mkdtemp()
    arrivals = f"{root}/arrivals"
    chunks = [[(t(600), "load", "ERROR new")], [(t(1), "load", "ERROR ten hours older")]]
    for i, rows in enumerate(chunks):
        os.makedirs(arrivals, exist_ok=True)
        src = _write_log_chunk(spark, f"{root}/staging", i, rows)
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), f"{arrivals}/c{i:03d}-{name}")
        streams.stream_error_alarms(streams.log_stream(spark, arrivals, 1), f"{root}/out",
                                    f"{root}/ckpt", lateness=None, trigger=DRAIN).awaitTermination()
    got = sorted((r.window_start, r.error_count) for r in streams.read_alarm_counts(spark, f"{root}/out").collect())
    assert got == [(t(0), 1), (t(600), 1)]
