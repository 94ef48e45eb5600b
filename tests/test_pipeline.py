"""Pipeline stages on tiny hand-made batches: transform, stage, load, extract and resume."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermart.functions.stamps import stamp
from ordermart.plans import load as loading
from ordermart.plans import pipeline
from ordermart.plans.runs import late_landed_rows
from ordermart.plans.transform import star_rows
from ordermart.schemas import (ADDRESS, COUNTERPARTY, CURRENCY, DEPARTMENT, DESIGN, SALES_ORDER,
                               STAFF)
from ordermart.session import run_folder
from ordermart.sources import raw_zone, staged_zone, warehouse
from tests.conftest import rows_of

B1, B2, B3 = dt.datetime(2024, 9, 1, 0, 0, 20, 369369), dt.datetime(2024, 9, 1, 0, 5), \
    dt.datetime(2024, 9, 9, 0, 10)
STAMP = dt.datetime(2024, 1, 1, 12, 0, 0, 500)


def frames(spark, staff=(), department=(), counterparty=(), address=(), orders=(), design=(),
           currency=()):
    return {
        "staff": spark.createDataFrame(list(staff), STAFF),
        "department": spark.createDataFrame(list(department), DEPARTMENT),
        "counterparty": spark.createDataFrame(list(counterparty), COUNTERPARTY),
        "address": spark.createDataFrame(list(address), ADDRESS),
        "sales_order": spark.createDataFrame(list(orders), SALES_ORDER),
        "design": spark.createDataFrame(list(design), DESIGN),
        "currency": spark.createDataFrame(list(currency), CURRENCY),
    }


def staff_row(sid, dept, batch, updated=STAMP):
    return (sid, "Ann ", "Lee", dept, None, STAMP, updated, batch)


def dept_row(did, name, batch, updated=STAMP):
    return (did, name, "Leeds", "Boss", STAMP, updated, batch)


def order_row(oid, batch, delivery="2024-09-02", payment="TBC"):
    return (oid, STAMP, STAMP, 1, 1, 1, 5, None, 1, delivery, payment, 1, batch)


@pytest.fixture
def history(spark):
    # Batch 1: two staff in department 1; batch 2: only department 1 renamed;
    # batch 3: staff 1 moves to department 2, department 2 appears.
    return frames(
        spark,
        staff=[staff_row(1, 1, B1), staff_row(2, 1, B1), staff_row(1, 2, B3), staff_row(3, None, B1)],
        department=[dept_row(1, "Sales", B1), dept_row(1, "Sales EU", B2), dept_row(2, "Ops", B3)],
        orders=[order_row(10, B1), order_row(11, B3, delivery="2024-02-30")])


def test_department_change_reemits_staff_with_new_name(spark, history):
    rows = star_rows(history, {t: history[t] for t in pipeline.LOOKUP_SOURCES})["dim_staff"]
    got = sorted((r.batch_ts, r.staff_id, r.department_name) for r in rows.collect())
    assert got == [(B1, 1, "Sales"), (B1, 2, "Sales"), (B1, 3, None),
                   (B2, 1, "Sales EU"), (B2, 2, "Sales EU"),
                   (B3, 1, "Ops")]


def test_stepwise_run_resumes_after_a_stop_and_matches_one_pass(spark, history):
    one = pipeline.Zones.under(tempfile.mkdtemp())
    full = pipeline.run_batches(spark, history, one, step=dt.timedelta(days=1))
    stopped = pipeline.Zones.under(tempfile.mkdtemp())
    pipeline.run_batches(spark, history, stopped, step=dt.timedelta(days=1), stop_after_steps=1)
    resumed = pipeline.run_batches(spark, history, stopped, step=dt.timedelta(days=1))
    cols = ["batch_ts", "fact_rows", "staff_rows", "counterparty_rows"]
    assert sorted(map(tuple, full.select(cols).collect())) == sorted(map(tuple, resumed.select(cols).collect()))
    counts = {r.table_name: r.row_count for r in
              warehouse.row_counts(spark, stopped.warehouse, ["fact_sales_order", "dim_staff"]).collect()}
    assert counts == {"fact_sales_order": 2, "dim_staff": 6}
    fact = warehouse.read(spark, stopped.warehouse, "fact_sales_order")
    assert dict(fact.dtypes)["agreed_delivery_date"] == "date"
    bad = spark.read.parquet(stopped.quarantine).select("column_name", "bad_value").collect()
    assert sorted(map(tuple, bad)) == [("agreed_delivery_date", "2024-02-30"),
                                      ("agreed_payment_date", "TBC"), ("agreed_payment_date", "TBC")]


def test_warehouse_append_creates_table_and_rejects_unknown_columns(spark):
    root = tempfile.mkdtemp()
    rows = spark.createDataFrame([(1, "a", B1), (2, "b", B1), (3, "c", B1)],
                                 "design_id long, design_name string, batch_ts timestamp_ntz")
    warehouse.append(rows, root, "dim_design")
    warehouse.append(rows.limit(1).select("design_name", "design_id", "batch_ts"), root, "dim_design")
    assert warehouse.read(spark, root, "dim_design").count() == 4
    with pytest.raises(warehouse.UnknownColumnError):
        warehouse.append(rows.withColumn("colour", F.lit("red")), root, "dim_design")
    assert warehouse.read(spark, root, "dim_design").count() == 4


def test_restore_temporal_types_keeps_bad_dates_out(spark):
    fact = spark.createDataFrame(
        [(1, "2024-01-01", "2024-02-29", "2024-03-01"), (2, "2024-01-01", "2024-02-30", None),
         (3, None, "", " 2024-01-01"), (4, "2024-01-01", "2024-9-5", "03/11/2024")],
        "sales_order_id long, created_date string, agreed_payment_date string, agreed_delivery_date string")
    kept = loading.restore_temporal_types(fact).collect()
    assert [(r.sales_order_id, r.agreed_payment_date) for r in kept] == [(1, dt.date(2024, 2, 29))]
    bad = sorted(tuple(r) for r in loading.bad_fact_dates(fact).select(
        "sales_order_id", "column_name", "bad_value").collect())
    assert bad == [(2, "agreed_payment_date", "2024-02-30"), (3, "agreed_delivery_date", " 2024-01-01"),
                   (4, "agreed_delivery_date", "03/11/2024"), (4, "agreed_payment_date", "2024-9-5")]


def test_raw_zone_round_trip_keeps_microseconds_nulls_and_empty_batches(spark):
    root = tempfile.mkdtemp()
    orders = spark.createDataFrame([order_row(1, B1), (2, None, None, None, None, None, None, None,
                                                       None, None, None, None, B1)], SALES_ORDER)
    folder = raw_zone.land_change_set(orders, root, "sales_order", B1)
    assert folder.endswith("batch_id=20240901T000020369369")
    empty = raw_zone.land_change_set(orders.limit(0), root, "sales_order", B2)
    back = raw_zone.decode(raw_zone.read_raw(spark, root, "sales_order"), "sales_order")
    rows = sorted(back.collect(), key=lambda r: r.sales_order_id)
    assert rows[0].created_at == STAMP and rows[0].batch_ts == B1
    assert rows[1].created_at is None and rows[1].agreed_delivery_date is None
    assert raw_zone.read_raw_folders(spark, root, "sales_order", [empty]).count() == 0
    text = spark.read.text(folder).collect()[0].value
    assert '"created_at":"2024-01-01 12:00:00.000500"' in text and '"unit_price":null' in text


def test_staged_manifest_with_missing_file_raises(spark):
    root = tempfile.mkdtemp()
    with pytest.raises(FileNotFoundError):
        staged_zone.read_staged_manifest(spark, [f"{root}/dim_design/load_id=20240901T000000000000"])


def test_extract_commits_only_after_all_tables_land(spark, history):
    zones = pipeline.Zones.under(tempfile.mkdtemp())

    def failing(table):
        if table == "sales_order":
            raise RuntimeError("source went away")
        return history[table]

    with pytest.raises(RuntimeError):
        pipeline.extract_window(spark, failing, zones, 7, None, B3)
    assert [r.status for r in pipeline.run_statuses(spark, zones.control).collect()] == ["pending"]
    manifest, counts = pipeline.extract_window(spark, lambda t: history[t], zones, 7, None, B3)
    assert [r.status for r in pipeline.run_statuses(spark, zones.control).collect()] == ["committed"]
    assert counts["staff"] == 4 and counts["sales_order"] == 2 and counts["design"] == 0
    assert set(manifest) == set(pipeline.SOURCE_TABLES)


def test_calendar_dimension_matches_sql(spark):
    from ordermart import jobs
    from ordermart.plans.pipeline_sql import DIM_DATE_SQL
    from tests.conftest import assert_same, data_dir
    folder = data_dir("sf0.001")
    assert_same(jobs.dim_date(spark, folder), folder, DIM_DATE_SQL)


def test_whole_file_json_arrays_and_bare_objects_are_read(spark):
    import json
    import os
    root = tempfile.mkdtemp()
    one = raw_zone.partition_folder(root, "currency", B1)
    two = raw_zone.partition_folder(root, "currency", B2)
    for folder in (one, two):
        os.makedirs(folder)
    rows = [{"currency_id": 1, "currency_code": "GBP", "created_at": "2022-11-03 14:20:52.186000",
             "last_updated": None, "batch_ts": "2024-09-01 00:00:20.369369"},
            {"currency_id": 2, "currency_code": "usd", "created_at": None, "last_updated": None,
             "batch_ts": "2024-09-01 00:00:20.369369"}]
    with open(f"{one}/data.json", "w") as out:
        json.dump(rows, out, indent=4)
    with open(f"{two}/data.json", "w") as out:
        json.dump(rows[0], out, indent=4)
    got = raw_zone.read_raw_folders(spark, root, "currency", [one, two], multi_line=True)
    assert sorted((r.currency_id, r.batch_id) for r in got.collect()) == [
        (1, "20240901T000020369369"), (1, "20240901T000500000000"), (2, "20240901T000020369369")]


def test_window_bounds_exclude_lower_and_include_upper(spark):
    from ordermart.plans.shapes import changed_rows
    lo, hi = dt.datetime(2024, 9, 1, 0, 0), dt.datetime(2024, 9, 1, 0, 5)
    rows = [(1, lo, lo), (2, lo, hi), (3, None, hi + dt.timedelta(microseconds=1)),
            (4, None, None), (5, lo - dt.timedelta(days=1), lo + dt.timedelta(microseconds=1))]
    df = spark.createDataFrame(rows, "id long, created_at timestamp_ntz, last_updated timestamp_ntz")
    assert sorted(r.id for r in changed_rows(df, lo, hi).collect()) == [2, 5]
    assert sorted(r.id for r in changed_rows(df, lo).collect()) == [2, 3, 5]
    assert sorted(r.id for r in changed_rows(df, None, hi).collect()) == [1, 2, 5]


def test_manifest_scan_counts_empty_files_and_skips_missing_ones(spark):
    from ordermart.plans import scans
    from ordermart.schemas import EXTRACT_RUNS
    root = tempfile.mkdtemp()
    b4, b5 = dt.datetime(2024, 9, 2), dt.datetime(2024, 9, 3)

    def path(ts, table):
        return f"data/by time/{ts:%Y/%m-%B/%d/%H:%M:%S.%f}/{table}"

    runs = [(1, None, B1, B1, "committed", [path(B1, "currency"), path(B1, "design")]),
            (2, B1, B2, B2, "committed", [path(B2, "currency")]),
            (3, B2, B3, None, "failed", [path(B3, "currency")]),
            (4, B3, b4, b4, "committed", [])]
    landed_runs = spark.createDataFrame(runs, EXTRACT_RUNS)
    tables = {"currency": spark.createDataFrame([(1, "GBP", STAMP, STAMP, B1)], CURRENCY),
              "design": spark.createDataFrame([], DESIGN)}
    scans.land_listed(tables, landed_runs, root)
    # Run 5 lists a file that was never landed: it is logged and skipped.
    scanned_runs = spark.createDataFrame(runs + [(5, b4, b5, b5, "committed", [path(b5, "staff")])],
                                         EXTRACT_RUNS)
    got = sorted(tuple(r) for r in scans.scan_manifests(spark, scanned_runs, root).collect())
    assert got == [(1, "currency", 1), (1, "design", 0), (2, "currency", 0)]


def test_redoing_uncommitted_windows_twice_lands_rows_once(spark, history):
    from ordermart.schemas import EXTRACT_RUNS
    zones = pipeline.Zones.under(tempfile.mkdtemp())
    runs = spark.createDataFrame(
        [(1, None, B1, B1, "committed", []), (2, B1, B3, None, "failed", [])], EXTRACT_RUNS)
    def read(t):
        return history[t]
    for _ in range(2):
        landed = {(r.run_id, r.table_name): r.row_count
                  for r in pipeline.redo_uncommitted(spark, read, zones, runs).collect()}
    # Orders and staff were stamped before B1, so window (B1, B3] holds none of them.
    assert landed.get((2, "sales_order"), 0) == 0
    back = raw_zone.read_raw(spark, zones.raw, "staff")
    assert back.count() == 0
    statuses = {r.run_id: r.status for r in pipeline.run_statuses(spark, zones.control).collect()}
    assert statuses == {2: "committed"}
    late = spark.createDataFrame([order_row(50, B3)], SALES_ORDER).withColumn(
        "last_updated", F.lit(B2).cast("timestamp_ntz"))
    def read2(t):
        return late if t == "sales_order" else history[t]
    for _ in range(2):
        pipeline.redo_uncommitted(spark, read2, zones, runs)
    orders = raw_zone.read_raw(spark, zones.raw, "sales_order")
    assert [r.sales_order_id for r in orders.collect()] == [50]


def test_new_and_late_batches_are_taken_up_by_a_rerun(spark, history):
    """A batch that lands after its neighbours were loaded is loaded by the next run, with its own lookups."""
    zones = pipeline.Zones.under(run_folder(spark, "late"))
    stamps = sorted({r.batch_ts for t in history.values() for r in t.select("batch_ts").distinct().collect()})
    late = stamps[1]
    early = {t: df.where(F.col("batch_ts") != stamp(late)) for t, df in history.items()}
    pipeline.run_batches(spark, early, zones, step=dt.timedelta(days=7))
    pipeline.run_batches(spark, history, zones, step=dt.timedelta(days=7))
    at_once = pipeline.Zones.under(run_folder(spark, "once"))
    pipeline.run_batches(spark, history, at_once, step=dt.timedelta(days=7))
    for table in ("fact_sales_order", "dim_staff"):
        assert rows_of(warehouse.read(spark, zones.warehouse, table).drop("load_id")) == \
            rows_of(warehouse.read(spark, at_once.warehouse, table).drop("load_id"))


def test_an_empty_replay_replaces_and_keeps_the_calendar(spark, history):
    zones = pipeline.Zones.under(run_folder(spark, "replay"))
    manifest, _ = pipeline.extract_window(spark, lambda t: history[t], zones, 1, None, B3)
    _, first = pipeline.star_transform(spark, zones, manifest, B3)
    pipeline.star_load(spark, zones, pipeline.star_transform(spark, zones, manifest, B3)[0])
    assert first["fact_sales_order"] > 0
    manifest, _ = pipeline.extract_window(spark, lambda t: history[t].limit(0), zones, 1, None, B3)
    staged, again = pipeline.star_transform(spark, zones, manifest, B3)
    pipeline.star_load(spark, zones, staged)
    assert again["fact_sales_order"] == 0 and again["dim_date"] == first["dim_date"] > 0
    assert warehouse.read(spark, zones.warehouse, "fact_sales_order").count() == 0


def test_a_late_row_is_reported_once_with_the_first_batch_due(spark):
    day = lambda h: dt.datetime(2024, 9, 1, h)
    runs = spark.createDataFrame([(None, day(1)), (day(1), day(4)), (day(2), day(3)), (None, day(9))],
                                 "window_lo timestamp_ntz, window_hi timestamp_ntz")
    orders = spark.createDataFrame(
        [(1, day(0), None, day(5)), (2, day(2), day(3), day(5)), (3, day(2), None, day(5)), (4, day(8), None, day(9)),
         (5, day(6), None, day(10)), (3, day(2), None, day(5))],
        "sales_order_id long, created_at timestamp_ntz, last_updated timestamp_ntz, batch_ts timestamp_ntz")
    got = sorted((r.sales_order_id, r.due_batch_ts, r.delay_seconds) for r in late_landed_rows(orders, runs).collect())
    assert got == [(1, day(1), 14400), (2, day(3), 7200), (3, day(4), 3600), (3, day(4), 3600), (5, day(9), 3600)]


def test_stamps_do_not_follow_the_drivers_time_zone(spark):
    """The zone is read when a process starts its clock, so it is changed and restored here."""
    import os
    import time
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        text = spark.range(1).select(stamp(dt.datetime(2024, 9, 1, 2)).cast("string")).first()[0]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert text == "2024-09-01 02:00:00"
