"""Turning landed batches into star rows, for one batch or many at once.

A batch yields seven star tables.  The fact, locations, designs and currencies
are row-for-row shapes of the batch's own rows.  Staff and counterparties also
need a lookup (department, legal address): every staff row of the batch gets
the department version in force at the batch, and when a department changes
in a batch, every other staff member whose version in force has that
department is emitted again with the new name, so the dimension never keeps a
stale lookup.  Counterparties follow their legal addresses the same way.

All of this is expressed for a set of batches at once: "the version in force
at batch T" is a key-equal range join on effective versions
(valid_from <= T < valid_until), so a month of five-minute batches is one
plan instead of thousands of small jobs.  `history` supplies the lookup
tables' rows up to the last batch (or a carried snapshot plus the new rows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.stamps import stamp
from ordermart.functions.calendar import calendar_extension, dim_date
from ordermart.operators import star
from ordermart.operators.versions import as_of, effective_versions, latest_versions
from ordermart.schemas import COUNTERPARTY, STAFF, added_columns


def _follow_lookup_changes(batch_rows: DataFrame, history: DataFrame, key: str,
                           lookup_batch: DataFrame, lookup_key: str, ref_col: str,
                           columns) -> DataFrame:
    """The batch's own rows plus, per changed lookup key, the other keys referring to it.

    `lookup_batch` holds the lookup rows landed in the batches; a key whose
    version in force at batch T refers to a lookup key changed in T (and that
    has no row of its own in T) is emitted again for T.
    """
    events = lookup_batch.select(F.col(lookup_key).alias("_lk"), F.col("batch_ts").alias("_ev_ts")) \
        .distinct()
    versions = effective_versions(history, [key])
    hit = events.join(versions, (F.col(ref_col) == F.col("_lk"))
                      & (F.col("valid_from") < F.col("_ev_ts"))
                      & (F.col("valid_until").isNull() | (F.col("_ev_ts") < F.col("valid_until"))))
    again = hit.select(*[F.col(c) for c in columns if c != "batch_ts"],
                       F.col("_ev_ts").alias("batch_ts"))
    return batch_rows.select(*columns).unionByName(again)


def star_rows(batch: dict[str, DataFrame], history: dict[str, DataFrame],
              follow_lookups: bool = True, names: DataFrame | None = None) -> dict[str, DataFrame]:
    """Star rows (each with its batch_ts) for every batch present in `batch`.

    `batch` holds the seven tables' rows of the batches being transformed;
    `history` holds staff, department, counterparty and address rows up to the
    last of those batches (older rows may be reduced to a snapshot of the
    latest version per key).  With follow_lookups=False, staff and
    counterparties are joined to their lookups but not re-emitted when only
    the lookup changed.
    """
    out = {
        "fact_sales_order": star.fact_sales_order(batch["sales_order"]),
        "dim_location": star.dim_location(batch["address"]),
        "dim_design": star.dim_design(batch["design"]),
        "dim_currency": star.dim_currency(batch["currency"], names),
    }
    staff_cols = [f.name for f in STAFF.fields]
    cp_cols = [f.name for f in COUNTERPARTY.fields] + added_columns(batch["counterparty"].columns, "counterparty")
    if follow_lookups:
        staff_rows = _follow_lookup_changes(batch["staff"], history["staff"], "staff_id",
                                            batch["department"], "department_id", "department_id",
                                            staff_cols)
        cp_rows = _follow_lookup_changes(batch["counterparty"], history["counterparty"],
                                         "counterparty_id", batch["address"], "address_id",
                                         "legal_address_id", cp_cols)
    else:
        staff_rows, cp_rows = batch["staff"], batch["counterparty"]

    dept_versions = effective_versions(history["department"], ["department_id"]).select(
        "department_id", "department_name", "location", "valid_from", "valid_until")
    with_dept = as_of(staff_rows, dept_versions, "department_id", "department_id", "batch_ts",
                      prefix="d_")
    out["dim_staff"] = with_dept.select(
        "staff_id", "first_name", "last_name", F.col("d_department_name").alias("department_name"),
        F.col("d_location").alias("location"), "email_address", "batch_ts")

    addr_versions = effective_versions(history["address"], ["address_id"]).select(
        "address_id", *star.ADDRESS_FIELDS, *added_columns(history["address"].columns, "address"), "valid_from", "valid_until")
    with_addr = as_of(cp_rows, addr_versions, "legal_address_id", "address_id", "batch_ts",
                      prefix="a_")
    out["dim_counterparty"] = with_addr.select(
        "counterparty_id", "counterparty_legal_name", *star.legal_address_columns("a_"),
        *star.added_to_counterparty(cp_cols, history["address"].columns, "a_"), "batch_ts")
    return out


def star_rows_full_load(tables: dict[str, DataFrame], batch_ts: dt.datetime,
                        names: DataFrame | None = None) -> dict[str, DataFrame]:
    """One star batch built from whole tables, with lookups at their latest version.

    Used to rebuild the warehouse from a full extract: every row becomes part of
    the batch `batch_ts`; staff and counterparties are joined to the latest
    department and address of each key.
    """
    ts = stamp(batch_ts)
    batch = {name: df.withColumn("batch_ts", ts) for name, df in tables.items()}
    out = {
        "fact_sales_order": star.fact_sales_order(batch["sales_order"]),
        "dim_location": star.dim_location(batch["address"]),
        "dim_design": star.dim_design(batch["design"]),
        "dim_currency": star.dim_currency(batch["currency"], names),
        "dim_staff": star.dim_staff(batch["staff"], latest_versions(tables["department"],
                                                                    ["department_id"])),
        "dim_counterparty": star.dim_counterparty(batch["counterparty"],
                                                  latest_versions(tables["address"], ["address_id"])),
    }
    return out


def calendar_rows(spark: SparkSession, horizon: dt.date | None, batch_dates: list[dt.date],
                  start: dt.date | None = None) -> tuple[DataFrame | None, dt.date | None, list]:
    """Calendar days to add while batches at `batch_dates` (ascending) are processed.

    Returns the new rows (each tagged with the batch date that added them), the
    new horizon and the list of (batch_date, first_day, last_day) extensions.
    Only the first batch date and those that reach the extension threshold
    matter, so this walks at most a handful of dates.
    """
    kwargs = {"start": start} if start else {}
    added = []
    for day in batch_dates:
        ext = calendar_extension(horizon, day, **kwargs)
        if ext is None:
            continue
        added.append((day, ext[0], ext[1]))
        horizon = ext[1]
    if not added:
        return None, horizon, added
    parts = [dim_date(spark, lo, hi).withColumn("_batch_date", F.lit(day)) for day, lo, hi in added]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows, horizon, added
