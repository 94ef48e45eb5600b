"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds one Parquet dataset per table (`<folder>/<table>.parquet`):
the seven source tables as landed by extraction (every extracted image of a
row, tagged with its batch_ts), the extraction control records and the stage
log.  Each job returns a DataFrame; jobs that keep tables of their own between
steps write them under a fresh folder inside spark.checkpoint.dir.
"""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.stamps import stamp
from ordermart.functions import calendar, stamps
from ordermart.operators import star
from ordermart.plans import (approx, change_log, current, erasure, handover, history, late_commits, monitoring, movement, pipeline,
                             quality, reconciliation, runs, scans, shapes, upsert, versioned, wide)
from ordermart.plans import load as loading
from ordermart.schemas import (DIMENSION_SOURCES, SALES_ORDER, SOURCE_KEYS, SOURCE_TABLES,
                               STAR_TABLES)
from ordermart.session import run_folder
from ordermart.sources import files as source_files
from ordermart.sources import loads, raw_zone, sorted_tables, source, splits, staged_zone, warehouse
from ordermart.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# Current-state sales reports -------------------------------------------------

def sales_value_by_currency_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and value per currency and creation month, each order once."""
    return current.sales_value_by_currency_month(_t(spark, folder, "sales_order"))


def sales_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders and units per selling staff member's current department."""
    return current.sales_by_department(_t(spark, folder, "sales_order"),
                                       _t(spark, folder, "staff"),
                                       _t(spark, folder, "department"))


def sales_by_counterparty_country(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders and value per currency and counterparty's legal country."""
    return current.sales_by_counterparty_country(_t(spark, folder, "sales_order"),
                                                 _t(spark, folder, "counterparty"),
                                                 _t(spark, folder, "address"))


def units_by_delivery_city(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders and units per city of the agreed delivery location."""
    return current.units_by_delivery_city(_t(spark, folder, "sales_order"),
                                          _t(spark, folder, "address"))


def top_designs_by_units(spark: SparkSession, folder: str) -> DataFrame:
    """The ten designs with the most units over current orders."""
    return current.top_designs_by_units(_t(spark, folder, "sales_order"),
                                        _t(spark, folder, "design"))


def top_counterparties_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per currency, the ten counterparties with the largest current order value."""
    return current.top_counterparties_by_value(_t(spark, folder, "sales_order"))


def orders_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders and units by weekday of creation (Monday 1 to Sunday 7)."""
    return current.orders_by_weekday(_t(spark, folder, "sales_order"))


def delivery_payment_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How many current orders have each gap between agreed delivery and payment."""
    return current.delivery_payment_lag(_t(spark, folder, "sales_order"))


def sales_movement_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and currency: value added by new orders, changed by revisions, and at closing."""
    return movement.sales_movement_by_day(_t(spark, folder, "sales_order"))


# Snapshots and histories ---------------------------------------------------

SNAPSHOT_AS_OF = dt.datetime(2024, 9, 20)


def source_snapshot_as_of(spark: SparkSession, folder: str,
                          as_of_ts: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """The sales_order source as of one extraction: latest landed version per order."""
    return history.source_snapshot_as_of(_t(spark, folder, "sales_order"), as_of_ts)


def dim_staff_current(spark: SparkSession, folder: str) -> DataFrame:
    """Each staff member's latest version with the latest version of its department."""
    return history.dim_staff_current(_t(spark, folder, "staff"), _t(spark, folder, "department"))


def dim_counterparty_current(spark: SparkSession, folder: str) -> DataFrame:
    """Latest counterparty versions with the latest version of their legal address."""
    return history.dim_counterparty_current(_t(spark, folder, "counterparty"),
                                            _t(spark, folder, "address"))


def staff_department_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity interval of every staff version (department moves over time)."""
    return history.staff_department_history(_t(spark, folder, "staff"))


def counterparty_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity interval of every counterparty version (legal address moves)."""
    return history.counterparty_address_history(_t(spark, folder, "counterparty"))


def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: distinct versions landed, rows landed, first and last seen."""
    return history.order_version_history(_t(spark, folder, "sales_order"))


def orders_by_department_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows by the department their staff member had when the row was landed."""
    return history.orders_by_department_at_order_time(
        _t(spark, folder, "sales_order"), _t(spark, folder, "staff"),
        _t(spark, folder, "department"))


# Stage-log monitoring --------------------------------------------------------

def error_log_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Stage log lines that report an error."""
    return monitoring.error_log_filter(_t(spark, folder, "stage_log"))


def error_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage, the five-minute periods with error lines (each one alarms)."""
    return monitoring.error_alarms(_t(spark, folder, "stage_log"))


def alarm_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Back-to-back alarming periods of a stage merged into episodes."""
    return monitoring.alarm_episodes(_t(spark, folder, "stage_log"))


def error_counts_by_stage_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily log lines, error lines and distinct error messages per stage."""
    return monitoring.error_counts_by_stage_day(_t(spark, folder, "stage_log"))


def top_error_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent error first lines per stage."""
    return monitoring.top_error_messages(_t(spark, folder, "stage_log"))


def stage_run_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each stage's log lines grouped into sessions separated by a minute of silence."""
    return monitoring.stage_run_sessions(_t(spark, folder, "stage_log"))


# Data quality ---------------------------------------------------------------

def _sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: _t(spark, folder, name) for name in SOURCE_TABLES}


def batch_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows per extraction batch and source table."""
    return quality.batch_row_counts(_sources(spark, folder))


def null_stamp_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table: rows the change filter never picks up, and inconsistent stamps."""
    return quality.null_stamp_rows(_sources(spark, folder))


def duplicate_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order images landed more than once (replayed files or overlapping windows)."""
    return quality.duplicate_landed_rows(_t(spark, folder, "sales_order"))


def invalid_currency_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Currencies without an ISO 4217 name, and how many order rows use them."""
    return quality.invalid_currency_codes(_t(spark, folder, "currency"),
                                          _t(spark, folder, "sales_order"))


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows whose foreign keys match no landed dimension row."""
    targets = {t: _t(spark, folder, t) for t in ("staff", "counterparty", "currency", "design",
                                                 "address")}
    return quality.orphan_fact_keys(_t(spark, folder, "sales_order"), targets)


def dimension_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Staff whose department, and counterparties whose legal address, do not exist."""
    return quality.dimension_orphans(_t(spark, folder, "staff"), _t(spark, folder, "department"),
                                     _t(spark, folder, "counterparty"),
                                     _t(spark, folder, "address"))


def calendar_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every date the fact refers to lies inside the calendar's range."""
    return quality.calendar_coverage_check(_t(spark, folder, "sales_order"))


# Extraction runs --------------------------------------------------------------

def batch_completeness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Extraction runs whose manifest lacks some of the seven source tables."""
    return runs.batch_completeness_check(_t(spark, folder, "extract_runs"))


def run_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: runs by status and how long committed runs took."""
    return runs.run_durations(_t(spark, folder, "extract_runs"))


def errors_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Error log lines attached to the extraction run in progress, counted per run."""
    return runs.errors_per_run(_t(spark, folder, "stage_log"), _t(spark, folder, "extract_runs"))


def extract_window_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Time ranges that no committed extraction covered, adjacent windows merged."""
    return runs.extract_window_gaps(_t(spark, folder, "extract_runs"))


def extraction_latency_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day, how long order changes waited before being landed."""
    return runs.extraction_latency_by_day(_t(spark, folder, "sales_order"))


def late_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows landed in a later batch than the window holding their change stamp."""
    return runs.late_landed_rows(_t(spark, folder, "sales_order"), _t(spark, folder, "extract_runs"))


# Approximate reports ------------------------------------------------------------

def approx_distinct_counterparties_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct counterparties ordering per creation month."""
    return approx.approx_distinct_counterparties_by_month(_t(spark, folder, "sales_order"))


def approx_distinct_orders_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed and estimated distinct orders per landing day."""
    return approx.approx_distinct_orders_per_day(_t(spark, folder, "sales_order"))


def approx_unit_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile unit price per currency."""
    return approx.approx_unit_price_quantiles(_t(spark, folder, "sales_order"))


def approx_heavy_hitter_designs(spark: SparkSession, folder: str) -> DataFrame:
    """Designs appearing in more than one percent of all landed order rows."""
    return approx.approx_heavy_hitter_designs(_t(spark, folder, "sales_order"))


def sample_orders_for_audit(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of current orders for manual audit."""
    return approx.sample_orders_for_audit(_t(spark, folder, "sales_order"))


# Row-level shapes -----------------------------------------------------------------

CHANGE_CURSOR = dt.datetime(2024, 9, 15)


def changed_rows(spark: SparkSession, folder: str, lo: dt.datetime = CHANGE_CURSOR) -> DataFrame:
    """sales_order rows created or updated strictly after the extraction cursor."""
    return shapes.changed_rows(_t(spark, folder, "sales_order"), lo)


def source_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """sales_order read with its declared schema, columns in source order, row for row."""
    return source.scan_parquet_source(spark, folder, "sales_order")


def encode_for_json(spark: SparkSession, folder: str) -> DataFrame:
    """sales_order encoded for JSON: six-digit-fraction stamp text, decimals as doubles."""
    return stamps.encode_for_json(_t(spark, folder, "sales_order"))


def split_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Both audit stamps of every order row split into date text and time text."""
    return shapes.split_timestamp_columns(_t(spark, folder, "sales_order"))


def fact_sales_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed sales-order row shaped as a fact row."""
    return shapes.fact_rows(_t(spark, folder, "sales_order"))


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed address row shaped as a location dimension row."""
    return shapes.location_rows(_t(spark, folder, "address"))


def dim_design(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed design row shaped as a design dimension row."""
    return shapes.design_rows(_t(spark, folder, "design"))


def dim_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Every staff row with its department's name and location."""
    return shapes.staff_rows(_t(spark, folder, "staff"), _t(spark, folder, "department"))


def dim_counterparty(spark: SparkSession, folder: str) -> DataFrame:
    """Every counterparty row with its legal address fields."""
    return shapes.counterparty_rows(_t(spark, folder, "counterparty"), _t(spark, folder, "address"))


def dim_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Every currency row with its ISO 4217 name."""
    return shapes.currency_rows(_t(spark, folder, "currency"))


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension in ascending location_id order, null ids last."""
    return shapes.sorted_locations(_t(spark, folder, "address"))


# Pipeline: extract, transform, load ---------------------------------------------------

EXTRACT_HI = dt.datetime(2024, 10, 1)
REBUILD_TODAY = dt.date(2024, 10, 1)
HISTORY_STEP = dt.timedelta(days=7)


def _zones(spark: SparkSession, label: str) -> pipeline.Zones:
    return pipeline.Zones.under(run_folder(spark, label))


def _run_ts(spark: SparkSession, folder: str, run_id: int) -> dt.datetime:
    runs_df = _t(spark, folder, "extract_runs")
    return runs_df.where(F.col("run_id") == run_id).select("window_hi").first()[0]


def _frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def incremental_extract(spark: SparkSession, folder: str, lo: dt.datetime | None = None,
                        hi: dt.datetime = EXTRACT_HI) -> DataFrame:
    """Land every source row changed inside (lo, hi] as raw JSON under batch time hi.

    Returns the manifest counts (table_name, row_count), all seven tables.
    """
    zones = _zones(spark, "incremental_extract")
    _, counts = pipeline.extract_window(
        spark, lambda t: source.scan_parquet_source(spark, folder, t), zones, 1, lo, hi)
    return _frame(spark, sorted(counts.items()), "table_name string, row_count bigint")


def resume_pending_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Re-extract every window whose run never committed; report its order rows."""
    zones = _zones(spark, "resume_pending_extract")
    runs_df = _t(spark, folder, "extract_runs")
    landed = pipeline.redo_uncommitted(
        spark, lambda t: source.scan_parquet_source(spark, folder, t), zones, runs_df)
    orders = landed.where(F.col("table_name") == "sales_order").select("run_id", "row_count")
    todo = runs_df.where(F.col("status") != "committed").select(
        "run_id", "window_lo", "window_hi", "status")
    return todo.join(orders, "run_id", "left").select(
        "run_id", "window_lo", "window_hi", "status",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("sales_orders"))


def extract_late_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Run every extraction so that rows committed late, with an old stamp, are landed too, and once."""
    zones = _zones(spark, "extract_late_commits")
    late_commits.catch_up(spark, _t(spark, folder, "sales_order"), zones)
    return late_commits.landed_images(spark, zones)


def star_transform(spark: SparkSession, folder: str, run_id: int = 1) -> DataFrame:
    """Stage the seven star tables of one landed batch and report their row counts."""
    zones = _zones(spark, "star_transform")
    batch_ts = _run_ts(spark, folder, run_id)
    manifest = {}
    for table in SOURCE_TABLES:
        landed = _t(spark, folder, table).where(F.col("batch_ts") <= stamp(batch_ts))
        raw_zone.land_batches(landed, zones.raw, table)
        manifest[table] = raw_zone.path_in_manifest(table, batch_ts)
        if not source_files.path_exists(spark, raw_zone.partition_folder(zones.raw, table, batch_ts)):
            raw_zone.land_change_set(landed.limit(0), zones.raw, table, batch_ts)
    _, counts = pipeline.star_transform(spark, zones, manifest, batch_ts)
    return _frame(spark, sorted(counts.items()), "table_name string, row_count bigint")


def _history(spark: SparkSession, folder: str, label: str, load: bool = True):
    zones = _zones(spark, label)
    summary = pipeline.run_batches(spark, _sources(spark, folder), zones, step=HISTORY_STEP,
                                   load=load)
    return zones, summary


def star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Transform and append every landed batch in order; report warehouse row counts."""
    zones, _ = _history(spark, folder, "star_load")
    return warehouse.row_counts(spark, zones.warehouse, STAR_TABLES)


def multi_batch_star_history(spark: SparkSession, folder: str) -> DataFrame:
    """Transform and load batch after batch; report what each batch added."""
    _, summary = _history(spark, folder, "multi_batch_star_history")
    return pipeline.with_cumulative(summary)


def warehouse_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read back every warehouse table except the calendar and count its rows."""
    zones, _ = _history(spark, folder, "warehouse_scan")
    return warehouse.row_counts(spark, zones.warehouse,
                                [t for t in STAR_TABLES if t != "dim_date"])


def replay_staged_batch(spark: SparkSession, folder: str, run_id: int = 2) -> DataFrame:
    """Load one staged batch a second time; the warehouse fact must not change.

    Its staged rows become a load of their own, which takes the place of the batch's
    earlier rows in every warehouse table.
    """
    zones, _ = _history(spark, folder, "replay_staged_batch")
    pipeline.replay_batch(spark, zones, _run_ts(spark, folder, run_id))
    return warehouse.batch_counts(spark, zones.warehouse, "fact_sales_order")


def parquet_batch_scan(spark: SparkSession, folder: str, run_id: int = 1) -> DataFrame:
    """Stage every batch, then read one batch's staged tables through a manifest."""
    zones, _ = _history(spark, folder, "parquet_batch_scan", load=False)
    batch_ts = _run_ts(spark, folder, run_id)
    load_id = loads.current(spark, zones.staged).where(F.col("batch_ts") == stamp(batch_ts)).first().load_id
    paths = [staged_zone.staged_folder(zones.staged, t, load_id) for t in STAR_TABLES]
    tables = staged_zone.read_staged_manifest(spark, paths)
    parts = [df.where(F.col("batch_ts") == stamp(batch_ts))
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def manifest_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Carry every batch into the warehouse, each stage working from the stored paths of the one before."""
    return handover.run(spark, _sources(spark, folder), _zones(spark, "manifest_to_warehouse"), step_days=31)


def erase_staff_personal_data(spark: SparkSession, folder: str, staff_ids: tuple[int, ...] = (2, 5)) -> DataFrame:
    """Land, stage and load all staff, erase the personal data of some, and read the landed rows back."""
    zones = _zones(spark, "erase_staff_personal_data")
    stored = {t: _t(spark, folder, t) for t in ("staff", "department")}
    for name, df in stored.items():
        raw_zone.land_batches(df, zones.raw, name)
    landed = {t: raw_zone.decode(raw_zone.read_raw(spark, zones.raw, t), t) if t in stored else spark.createDataFrame([], SOURCE_TABLES[t])
              for t in SOURCE_TABLES}
    pipeline.run_batches(spark, landed, zones, step=HISTORY_STEP)
    erasure.erase_staff(spark, zones, staff_ids)
    return raw_zone.decode(raw_zone.read_raw(spark, zones.raw, "staff"), "staff")


def warehouse_rebuild(spark: SparkSession, folder: str, today: dt.date = REBUILD_TODAY) -> DataFrame:
    """Replace every warehouse table with a star built from one full extract."""
    zones = _zones(spark, "warehouse_rebuild")
    batch_ts = dt.datetime.combine(today, dt.time())
    pipeline.warehouse_rebuild(spark, _sources(spark, folder), zones, batch_ts, today)
    return warehouse.row_counts(spark, zones.warehouse, STAR_TABLES)


def warehouse_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append every batch's fact rows to an absent warehouse table; counts per batch."""
    zones = _zones(spark, "warehouse_append")
    fact = star.fact_sales_order(_t(spark, folder, "sales_order"))
    warehouse.append(fact, zones.warehouse, "fact_sales_order")
    return warehouse.batch_counts(spark, zones.warehouse, "fact_sales_order")


# Landing and staging round trips --------------------------------------------------------

def json_landing_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Land every sales_order batch as JSON and read it back through the encoded schema."""
    zones = _zones(spark, "json_landing_sink")
    raw_zone.land_batches(_t(spark, folder, "sales_order"), zones.raw, "sales_order", splittable=True)
    back = raw_zone.read_raw(spark, zones.raw, "sales_order")
    return back.drop(*raw_zone.PARTITIONS)


def batch_time_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Land sales_order under its batch times; report each batch's partition and path."""
    zones = _zones(spark, "batch_time_partition")
    raw_zone.land_batches(_t(spark, folder, "sales_order"), zones.raw, "sales_order")
    back = raw_zone.read_raw(spark, zones.raw, "sales_order")
    per_batch = back.groupBy("batch_ts", *raw_zone.PARTITIONS).agg(F.count(F.lit(1)).alias("row_count"))
    ts = F.to_timestamp_ntz(F.col("batch_ts"), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return per_batch.select(ts.alias("batch_ts"), *raw_zone.PARTITIONS,
                            raw_zone.manifest_path(ts, F.lit("sales_order")).alias("path"),
                            "row_count")


def json_batch_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Land every run's listed files, then read the committed runs' manifests back."""
    zones = _zones(spark, "json_batch_scan")
    runs_df = _t(spark, folder, "extract_runs")
    return scans.land_and_scan_manifests(spark, _sources(spark, folder), runs_df, zones.raw)


def parquet_stage_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the fact by batch (empty batches included) and read it back unchanged."""
    zones = _zones(spark, "parquet_stage_sink")
    so = _t(spark, folder, "sales_order")
    staged_zone.stage_by_batch(star.fact_sales_order(so), zones.staged, "fact_sales_order")
    batches = reduce(DataFrame.unionByName, [df.select("batch_ts") for df in
                                             _sources(spark, folder).values()]).distinct()
    staged_zone.stage_empty_batches(
        batches.join(so.select("batch_ts").distinct(), "batch_ts", "left_anti"),
        zones.staged, "fact_sales_order")
    return staged_zone.read_staged(spark, zones.staged, "fact_sales_order").drop("load_id")


def compact_landed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Land every batch in files of its own, merge these into few per day, and report what each day now holds."""
    zones = _zones(spark, "compact_landed_batches")
    for name, df in _sources(spark, folder).items():
        raw_zone.land_batches(df, zones.raw, name)
        raw_zone.merge_days(spark, zones.raw, name)
    return scans.landed_days(spark, zones.raw)


def restore_temporal_types(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with DATE dates; malformed date rows go to a quarantine table instead."""
    zones = _zones(spark, "restore_temporal_types")
    fact = star.fact_sales_order(_t(spark, folder, "sales_order"))
    loading.write_quarantine(loading.bad_fact_dates(fact), zones.quarantine)
    return loading.restore_temporal_types(fact).drop("batch_ts")


def quarantine_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows whose agreed date text is not a real yyyy-MM-dd date, as quarantined."""
    zones = _zones(spark, "quarantine_bad_dates")
    loading.write_quarantine(quality.bad_date_rows(_t(spark, folder, "sales_order")),
                             zones.quarantine)
    return spark.read.parquet(zones.quarantine).select(*loading.QUARANTINE_COLUMNS)


# Current-state upserts ----------------------------------------------------------------------

def fact_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each step of batches into a current-state fact keyed by order."""
    so = _t(spark, folder, "sales_order")
    table = upsert.CurrentTable(spark, run_folder(spark, "fact_current_upsert"), "sales_order_id",
                                SALES_ORDER)
    for k, cond in enumerate(pipeline.batch_steps(so, HISTORY_STEP)):
        table.merge(so.where(cond), k)
    return star.fact_sales_order(table.read().drop("batch_ts"))


def dim_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every dimension's changes into current-state tables; report their sizes."""
    root = run_folder(spark, "dim_current_upsert")
    parts = []
    for name in DIMENSION_SOURCES:
        landed = _t(spark, folder, name)
        key = SOURCE_KEYS[name]
        table = upsert.CurrentTable(spark, f"{root}/{name}", key, SOURCE_TABLES[name])
        for k, cond in enumerate(pipeline.batch_steps(landed, HISTORY_STEP)):
            table.merge(landed.where(cond), k)
        changed = upsert.changed_keys(landed, key).select(F.count(F.lit(1))).scalar()
        parts.append(table.read().agg(F.count(F.lit(1)).alias("current_rows")).select(
            F.lit(name).alias("table_name"), "current_rows", changed.alias("changed_keys")))
    return reduce(DataFrame.unionByName, parts)


def changed_orders_for_warehouse(spark: SparkSession, folder: str,
                                 lo: dt.datetime = CHANGE_CURSOR) -> DataFrame:
    """Orders changed since the cursor, in warehouse shape (fact with DATE dates).

    The change filter reaches the Parquet scan; rows with malformed date text
    are held back, as they would be on the way into the warehouse.
    """
    changed = shapes.changed_rows(_t(spark, folder, "sales_order"), lo)
    return loading.restore_temporal_types(star.fact_sales_order(changed.drop("batch_ts")))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension as generated with the first landed batch.

    One row per day from 2020-01-01 through the first batch's date plus
    fifteen years, with Monday-1 weekdays and full English day and month names.
    """
    batches = reduce(DataFrame.unionByName, [df.select("batch_ts") for df in
                                             _sources(spark, folder).values()])
    first = batches.agg(F.min("batch_ts")).first()[0]
    span = calendar.calendar_extension(None, first.date())
    return calendar.dim_date(spark, *span)


# Tables for reporting tools ----------------------------------------------------

def current_sales_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Store one wide row per current order for reporting tools, and read it back."""
    path = run_folder(spark, "current_sales_wide")
    wide.current_sales_wide(_sources(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def duplicate_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Counterparties entered under several ids with the same legal name."""
    return wide.duplicate_counterparties(*(_t(spark, folder, t) for t in ("counterparty", "address", "sales_order")))


def staff_sales_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and units per staff version in force when each order version was landed."""
    return wide.staff_sales_at_order_time(_t(spark, folder, "sales_order"), _t(spark, folder, "staff"))


def warehouse_fact_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load every batch, then count the warehouse's fact rows and orders by batch date."""
    zones, _ = _history(spark, folder, "warehouse_fact_by_day")
    fact = warehouse.read(spark, zones.warehouse, "fact_sales_order")
    return fact.groupBy(F.to_date("batch_ts").alias("batch_date")).agg(
        F.count("*").alias("fact_rows"), F.count_distinct("sales_order_id").alias("orders"))


def extend_dim_date(spark: SparkSession, folder: str, today: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Keep a stored calendar ahead of every run date, and of a run today."""
    path = run_folder(spark, "calendar")
    days = _t(spark, folder, "sales_order").select(F.to_date("batch_ts").alias("d")).distinct().collect()  # one a day
    for day in sorted({r.d for r in days} | {today}):
        wide.extend_stored_calendar(spark, path, day)
    return spark.read.parquet(path)


def warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the batches of committed runs, then list the orders that the warehouse lacks or holds out of date."""
    zones, runs_df = _zones(spark, "warehouse_reconciliation"), _t(spark, folder, "extract_runs")
    landed = {t: reconciliation.committed_batches(df, runs_df) for t, df in _sources(spark, folder).items()}
    pipeline.run_batches(spark, landed, zones, step=HISTORY_STEP)
    return reconciliation.warehouse_reconciliation(
        _t(spark, folder, "sales_order"), warehouse.read(spark, zones.warehouse, "fact_sales_order"))


def sorted_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star tables in order of their ids, and report the rows and files of every id."""
    root, source_rows = run_folder(spark, "sorted_star_tables"), _sources(spark, folder)
    parts = []
    for name, rows in shapes.star_tables(source_rows).items():
        key = rows.columns[0]
        sorted_tables.write_sorted(rows, f"{root}/{name}", key)
        stored = spark.read.schema(rows.schema).parquet(f"{root}/{name}")
        parts.append(sorted_tables.rows_per_id(stored, key).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def even_read_splits(spark: SparkSession, folder: str, parts: int = splits.PARTS) -> DataFrame:
    """Divide each source table into ranges of ids with nearly equal row counts, and read it through them."""
    found = []
    for name, rows in _sources(spark, folder).items():
        ranges = splits.even_splits(rows, SOURCE_KEYS[name], parts)
        found.append(splits.rows_per_split(rows, ranges).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)


# Histories kept in tables -------------------------------------------------------

def field_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Keep an audit trail of every source table, extended step by step, and list all changed fields."""
    root = run_folder(spark, "field_change_log")
    for name, landed in _sources(spark, folder).items():
        for cond in pipeline.batch_steps(landed, HISTORY_STEP):
            change_log.extend(spark, root, name, landed.where(cond))
    return change_log.all_changes(spark, root)


def versioned_star(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star with dimension versions, and list the versions that each fact row refers to."""
    root = run_folder(spark, "versioned_star")
    versioned.store_versioned_star(spark, _sources(spark, folder), root)
    return spark.read.parquet(f"{root}/fact_sales_order").select(
        "sales_order_id", "batch_ts", "staff_version", "counterparty_version", "currency_version", "design_version", "location_version")
