"""The incremental pipeline: extract, transform and load, batch by batch or in bulk.

Folders (a `Zones`): raw (landed JSON), staged (Parquet star batches),
warehouse (appended star tables), quarantine (rejected values), control
(extraction runs, append-only status log) and state (what the stepwise runner
carries from one step to the next).
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.calendar import dim_date
from ordermart.functions.stamps import stamp
from ordermart.operators.versions import latest_versions
from ordermart.plans import load as loading
from ordermart.plans.erasure import without_erased
from ordermart.plans.shapes import in_window
from ordermart.plans.transform import calendar_rows, star_rows, star_rows_full_load
from ordermart.schemas import (DIM_DATE, LOAD_ORDER, SOURCE_TABLES, STAR_TABLES,
                               added_columns, with_batch_ts)
from ordermart.sources import loads, raw_zone, staged_zone, warehouse
from ordermart.sources.added_columns import completed, known, widen, widened
from ordermart.sources.files import path_exists
from ordermart.sources.growing import GrowingTable

log = logging.getLogger(__name__)

LOOKUP_SOURCES = ("staff", "department", "counterparty", "address")


@dataclasses.dataclass(frozen=True)
class Zones:
    raw: str
    staged: str
    warehouse: str
    quarantine: str
    control: str
    state: str

    @classmethod
    def under(cls, root: str) -> "Zones":
        return cls(*(f"{root}/{name}" for name in
                     ("raw", "staged", "warehouse", "quarantine", "control", "state")))


# Extraction control ------------------------------------------------------------

CONTROL_SCHEMA = "run_id bigint, window_lo timestamp_ntz, window_hi timestamp_ntz, " \
                 "finished_at timestamp_ntz, status string, manifest array<string>, " \
                 "recorded_at timestamp_ntz"


def utc_now() -> dt.datetime:
    """The time in UTC without a zone: it never goes back, as local time does in autumn."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def record_run(spark: SparkSession, control: str, run_id: int, lo, hi, status: str,
               manifest: list[str], finished_at=None) -> None:
    """Append one status record of a run to the control log (one row, written by Spark)."""
    now = utc_now()
    spark.createDataFrame([(run_id, lo, hi, finished_at, status, manifest, now)], CONTROL_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{control}/runs")


def run_statuses(spark: SparkSession, control: str) -> DataFrame:
    """The current record of every run: its latest status record."""
    if not path_exists(spark, f"{control}/runs"):
        return spark.createDataFrame([], CONTROL_SCHEMA).drop("recorded_at")
    log_rows = spark.read.schema(CONTROL_SCHEMA).parquet(f"{control}/runs")
    return latest_versions(log_rows, ["run_id"], order=("recorded_at",)).drop("recorded_at")


# Extract --------------------------------------------------------------------------

SourceReader = Callable[[str], DataFrame]


def _readable(read_source: SourceReader, zones: Zones, table: str) -> DataFrame:
    """A source table as it may be stored: without the personal data of erased staff."""
    rows = read_source(table)
    return without_erased(rows, zones.control) if table == "staff" else rows


def extract_window(spark: SparkSession, read_source: SourceReader, zones: Zones, run_id: int,
                   lo: dt.datetime | None, hi: dt.datetime) -> tuple[dict[str, str], dict[str, int]]:
    """Land every source row changed inside (lo, hi] under the batch time hi.

    The window is recorded as pending first and committed only after all seven
    tables have landed, so a stop in between leaves a pending window that the
    next run redoes.  Returns the manifest (table -> path) and row counts.
    """
    record_run(spark, zones.control, run_id, lo, hi, "pending", [])
    manifest, counts = {}, {}
    for table in SOURCE_TABLES:
        obs = Observation(f"extract_{table}_{run_id}")
        rows = _readable(read_source, zones, table).where(in_window(lo, hi)).observe(obs, F.count(F.lit(1)).alias("n"))
        raw_zone.land_change_set(rows, zones.raw, table, hi)
        manifest[table] = raw_zone.path_in_manifest(table, hi)
        counts[table] = int(obs.get["n"])
    record_run(spark, zones.control, run_id, lo, hi, "committed", list(manifest.values()),
               finished_at=utc_now())
    return manifest, counts


def redo_uncommitted(spark: SparkSession, read_source: SourceReader, zones: Zones,
                     runs: DataFrame) -> DataFrame:
    """Re-extract every window whose run did not commit, for all seven tables.

    The windows are taken from the control records; every table is filtered
    against all of them in one pass (a bucketed interval join on the rows'
    change stamp), landed into the windows' batch partitions (replacing any
    partial landing) and the runs are recorded as committed.  Returns
    (run_id, table_name, row_count) of what was landed.
    """
    from ordermart.operators.intervals import assign_interval
    todo = runs.where(F.col("status") != "committed").select(
        "run_id", F.col("window_lo").alias("_lo"), F.col("window_hi").alias("_hi"))
    counted = []
    for table in SOURCE_TABLES:
        rows = _readable(read_source, zones, table)
        changed = F.greatest(F.col("created_at"), F.col("last_updated"))
        keyed = rows.withColumn("_change", changed).where(F.col("_change").isNotNull())
        placed = assign_interval(keyed, "_change", todo, "_lo", "_hi")
        landed = placed.drop("batch_ts").withColumn("batch_ts", F.col("_hi"))
        landed = landed.select(*[f.name for f in SOURCE_TABLES[table].fields], "run_id")
        raw_zone.land_batches(landed.drop("run_id"), zones.raw, table)
        present = landed.select("batch_ts").distinct()
        raw_zone.land_empty_batches(todo.select(F.col("_hi").alias("batch_ts"))
                                    .join(present, "batch_ts", "left_anti"), zones.raw, table)
        counted.append(landed.groupBy("run_id").agg(F.count(F.lit(1)).alias("row_count"))
                       .select("run_id", F.lit(table).alias("table_name"), "row_count"))
    now = stamp(utc_now())
    done = runs.where(F.col("status") != "committed").select(
        "run_id", "window_lo", "window_hi", now.alias("finished_at"),
        F.lit("committed").alias("status"),
        F.transform(F.array(*[F.lit(t) for t in SOURCE_TABLES]),
                    lambda t: raw_zone.manifest_path(F.col("window_hi"), t)).alias("manifest"),
        now.alias("recorded_at"))
    done.write.mode("append").parquet(f"{zones.control}/runs")
    return reduce(DataFrame.unionByName, counted)


# Transform one batch ------------------------------------------------------------------

def read_landed_batch(spark: SparkSession, zones: Zones, manifest: dict[str, str]) -> dict[str, DataFrame]:
    """The batch's change sets read through explicit schemas; a missing file raises."""
    out = {}
    for table in SOURCE_TABLES:
        path = manifest.get(table)
        folder = path and raw_zone.folder_of_manifest_path(zones.raw, path)
        if folder is None or not path_exists(spark, folder):
            raise FileNotFoundError(f"landed {table} file of the batch is missing: {path}")
        out[table] = raw_zone.decode(raw_zone.read_raw_folders(spark, zones.raw, table, [folder]), table)
    return out


def _versions(spark: SparkSession, zones: Zones, table: str) -> GrowingTable:
    """Every version of a lookup table that loads have seen, with the load that saw it."""
    stored = T.StructType([*SOURCE_TABLES[table].fields, T.StructField("load_id", T.StringType())])
    return GrowingTable(spark, f"{zones.state}/versions/{table}", widened(stored, known(spark, zones.state, table)))


def _earlier_versions(spark: SparkSession, zones: Zones, table: str, batches: DataFrame) -> DataFrame:
    """The versions of a lookup table that other batches than `batches` hold."""
    kept = loads.only_current(_versions(spark, zones, table).read(), zones.staged)
    return kept.join(batches.select("batch_ts"), "batch_ts", "left_anti").drop("load_id")


def staged_calendar(spark: SparkSession, zones: Zones, batches: DataFrame, days: dict[dt.date, dt.datetime],
                    start: dt.date | None = None) -> DataFrame:
    """The calendar days that a load adds, each with the batch that added it.

    `days` has the first batch of every day of the load.  Batches that were staged
    before add the same days again; new ones extend what the calendar holds.
    """
    parts, horizon = [], None
    if path_exists(spark, f"{zones.staged}/dim_date"):
        spans = loads.only_current(staged_zone.read_staged(spark, zones.staged, "dim_date"), zones.staged) \
            .groupBy("batch_ts").agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi"))
        again = batches.select("batch_ts", F.lit(True).alias("again"))
        for r in spans.join(again, "batch_ts", "left").collect():  # one row per extension of the calendar
            horizon = max(horizon or r.hi, r.hi)
            if r.again:
                parts.append(dim_date(spark, r.lo, r.hi).withColumn("batch_ts", stamp(r.batch_ts)))
    rows, _, _ = calendar_rows(spark, horizon, sorted(days), start)
    if rows is not None:
        first = F.create_map(*[x for day, ts in days.items() for x in (F.lit(day), stamp(ts))])
        parts.append(rows.withColumn("batch_ts", first[F.col("_batch_date")]).drop("_batch_date"))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], with_batch_ts(DIM_DATE))


def stage_batches(spark: SparkSession, batch: dict[str, DataFrame], zones: Zones, batches: DataFrame,
                  calendar_start: dt.date | None = None) -> str | None:
    """Transform and stage the landed rows in `batch` as one load; returns its id.

    `batches` (batch_ts, digest) names the batches that the load holds, those without
    rows too.  Lookups come from the versions that other batches brought, plus these
    rows.  The load counts once its last step has recorded it.
    """
    batch = {**batch, "staff": without_erased(batch["staff"], zones.control)}
    for t in LOOKUP_SOURCES:
        gained = widen(spark, zones.state, t, added_columns(batch[t].columns, t))
        batch[t] = completed(batch[t].select(*SOURCE_TABLES[t].fieldNames(), *added_columns(batch[t].columns, t)), gained)
    history = {t: _earlier_versions(spark, zones, t, batches).unionByName(batch[t])
               for t in LOOKUP_SOURCES}
    rows = star_rows(batch, history)
    day_rows = batches.groupBy(F.to_date("batch_ts").alias("d")).agg(F.min("batch_ts").alias("t")).collect()  # one row per day
    if not day_rows:
        return None
    load_id = loads.new_load(spark, zones.staged)
    rows["dim_date"] = staged_calendar(spark, zones, batches, {r.d: r.t for r in day_rows}, calendar_start)
    for table in STAR_TABLES:
        staged_zone.stage_table(rows[table], zones.staged, table, load_id)
    for t in LOOKUP_SOURCES:
        _versions(spark, zones, t).append(batch[t].withColumn("load_id", F.lit(load_id)))

    counts = [staged_load(spark, zones, load_id, table).groupBy("batch_ts").agg(F.count(F.lit(1)).alias("n"))
              .select("batch_ts", F.lit(column).alias("k"), "n")
              for table, column in zip(("fact_sales_order", "dim_staff", "dim_counterparty"), loads.COUNTS)]
    per_batch = reduce(DataFrame.unionByName, counts).groupBy("batch_ts").pivot("k", list(loads.COUNTS)).agg(F.first("n"))
    loads.record(zones.staged, load_id, batches.join(per_batch, "batch_ts", "left").fillna(0, list(loads.COUNTS)))
    return load_id


def staged_load(spark: SparkSession, zones: Zones, load_id: str, table: str) -> DataFrame:
    """The rows of one star table that one load staged."""
    folder = staged_zone.staged_folder(zones.staged, table, load_id)
    return staged_zone.read_staged_manifest(spark, [folder])[table]


def star_transform(spark: SparkSession, zones: Zones, manifest: dict[str, str],
                   batch_ts: dt.datetime, calendar_start: dt.date | None = None
                   ) -> tuple[dict[str, str], dict[str, int]]:
    """Stage the seven star tables of one landed batch.

    Only the batch's own files are read; departments and addresses of earlier batches
    come from the versions that their transformation kept.  The stored calendar
    grows when the batch's date comes near its end.  Every table is staged, an empty
    one as a schema-only file.  Returns the staged manifest (table -> folder) and the
    row counts.
    """
    batch = read_landed_batch(spark, zones, manifest)
    one = spark.range(1).select(stamp(batch_ts).alias("batch_ts"))
    batches = one.join(loads.digests(batch), "batch_ts", "left")
    load_id = stage_batches(spark, batch, zones, batches, calendar_start)
    staged = {t: staged_zone.staged_folder(zones.staged, t, load_id) for t in STAR_TABLES}
    counts = [staged_load(spark, zones, load_id, t).agg(F.count("*").alias("n")).select(F.lit(t).alias("t"), "n") for t in STAR_TABLES]
    return staged, {r.t: r.n for r in reduce(DataFrame.unionByName, counts).collect()}


def star_load(spark: SparkSession, zones: Zones, staged_manifest: dict[str, str]) -> list[str]:
    """Append one staged load to the warehouse, dimensions first.

    The load id comes from the manifest's folders.  Its batches are then read from
    this load only, so a batch loaded again is not counted twice.
    """
    tables = staged_zone.read_staged_manifest(spark, list(staged_manifest.values()))
    load_ids = {p.rstrip("/").rsplit("load_id=", 1)[1] for p in staged_manifest.values()}
    if len(load_ids) != 1:
        raise ValueError(f"a staged manifest must name one load, got {sorted(load_ids)}")
    held = loads.history(spark, zones.staged).where(F.col("load_id") == load_ids.pop())
    return load_batches(spark, tables, zones, held)


def load_batches(spark: SparkSession, tables: dict[str, DataFrame], zones: Zones, batches: DataFrame) -> list[str]:
    """Append staged rows to the warehouse as one load that holds `batches` from its end on."""
    load_id = loads.new_load(spark, zones.warehouse)
    loaded = loading.load_tables(tables, zones.warehouse, zones.quarantine, load_id)
    loads.record(zones.warehouse, load_id, batches)
    return loaded


def replay_batch(spark: SparkSession, zones: Zones, batch_ts: dt.datetime) -> list[str]:
    """Load one staged batch again; its rows replace those that any load brought before."""
    this = F.col("batch_ts") == stamp(batch_ts)
    held = loads.current(spark, zones.staged).where(this)
    newest = held.first()
    if newest is None:
        raise ValueError(f"no staged load holds the batch {batch_ts}")
    return load_batches(spark, {t: staged_load(spark, zones, newest.load_id, t).where(this) for t in STAR_TABLES}, zones, held)


# Many batches, step by step, with carried state ------------------------------------------

def _step_bounds(first: dt.datetime, last: dt.datetime, step: dt.timedelta) -> list[tuple]:
    bounds, lo = [], first
    while lo <= last:
        bounds.append((lo, lo + step))
        lo = lo + step
    return bounds


def run_batches(spark: SparkSession, landed: dict[str, DataFrame], zones: Zones, *,
                step: dt.timedelta | None = dt.timedelta(days=7), load: bool = True,
                calendar_start: dt.date | None = None, stop_after_steps: int | None = None,
                batches: DataFrame | None = None) -> DataFrame:
    """Transform (and load) the landed batches that are new or have changed, in time order.

    A batch has changed if it gained, lost or changed a row in any table since it was
    last loaded; then it is loaded again, whole, in place of its earlier rows.  Batches
    run a `step` of time at once, or all together without one.  A lookup row that
    arrives late does not reload the other batches that refer to it.

    `landed` may hold the whole history, or only what could have changed: batches that
    it lacks stay as they are, unless `batches` (batch_ts) names them; then they are
    taken as empty now.  Returns the row counts of every batch staged so far.
    """
    seen = loads.digests(landed)
    if batches is not None:
        seen = batches.select("batch_ts").distinct().join(seen, "batch_ts", "left").fillna("", ["digest"])
    # stored, as each step comes back to it; the digests take a pass over all rows
    todo_folder = f"{zones.state}/todo/{uuid.uuid4().hex}"
    loads.changed(spark, zones.warehouse if load else zones.staged, seen).write.parquet(todo_folder)
    todo = spark.read.schema("batch_ts timestamp_ntz, digest string").parquet(todo_folder)
    first, last = todo.agg(F.min("batch_ts"), F.max("batch_ts")).first()
    if first is not None:
        bounds = _step_bounds(first, last, step or last - first + dt.timedelta(seconds=1))
        for lo, hi in bounds[:stop_after_steps]:
            _run_step(spark, landed, zones, todo, (F.col("batch_ts") >= stamp(lo)) & (F.col("batch_ts") < stamp(hi)), load, calendar_start)
    return loads.current(spark, zones.staged)


def _run_step(spark: SparkSession, landed: dict[str, DataFrame], zones: Zones, todo: DataFrame, in_step: Column,
              load: bool, calendar_start: dt.date | None) -> None:
    batches = todo.where(in_step)
    batch = {t: df.where(in_step).join(batches, "batch_ts", "left_semi").select(*df.columns) for t, df in landed.items()}
    load_id = stage_batches(spark, batch, zones, batches, calendar_start)
    if load and load_id:
        load_batches(spark, {t: staged_load(spark, zones, load_id, t) for t in STAR_TABLES}, zones, batches)


def loads_per_batch(spark: SparkSession, zones: Zones) -> DataFrame:
    """`batch_ts, loads, fact_rows`: how often each batch was loaded, and the fact rows that it has now."""
    fact = warehouse.read(spark, zones.warehouse, "fact_sales_order").groupBy("batch_ts").agg(F.count("*").alias("n"))
    times = loads.history(spark, zones.warehouse).groupBy("batch_ts").agg(F.count("*").alias("loads"))
    return times.join(fact, "batch_ts", "left").select("batch_ts", "loads", F.coalesce("n", F.lit(0)).cast("long").alias("fact_rows"))


def with_cumulative(summary: DataFrame) -> DataFrame:
    """Add the running total of fact rows over batches in time order (day by day)."""
    from ordermart.operators.sequence import running_total
    rows = summary.select("batch_ts", "fact_rows", "staff_rows", "counterparty_rows")
    return running_total(rows, [], "batch_ts", "fact_rows", "cumulative_fact_rows",
                         bucket=F.to_date("batch_ts"))


# Rebuild ------------------------------------------------------------------------

def warehouse_rebuild(spark: SparkSession, tables: dict[str, DataFrame], zones: Zones,
                      batch_ts: dt.datetime, today: dt.date) -> list[str]:
    """Replace the contents of all warehouse tables with a star built from one full extract.

    The new rows are written beside the old ones, dimensions first, and take their
    place in all seven tables at once; a rebuild that stops half-way changes nothing.
    """
    full = {t: df.where(in_window(None, None)) for t, df in tables.items()}
    rows = star_rows_full_load(full, batch_ts)
    cal, _, _ = calendar_rows(spark, None, [today])
    rows["dim_date"] = cal.drop("_batch_date").withColumn("batch_ts", stamp(batch_ts))
    load_id = loads.new_load(spark, zones.warehouse)
    loading.load_tables(rows, zones.warehouse, zones.quarantine, load_id)
    loads.record(zones.warehouse, load_id, spark.range(1).select(stamp(batch_ts).alias("batch_ts")), replaces_all=True)
    return list(LOAD_ORDER)


def batch_steps(df: DataFrame, step: dt.timedelta) -> list:
    """Conditions selecting consecutive `step`-long ranges of batch_ts, in time order."""
    first, last = df.agg(F.min("batch_ts"), F.max("batch_ts")).first()
    if first is None:
        return []
    ts = F.col("batch_ts")
    return [(ts >= stamp(lo)) & (ts < stamp(hi))
            for lo, hi in _step_bounds(first, last, step)]
