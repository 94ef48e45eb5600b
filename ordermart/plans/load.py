"""Preparing staged star rows for the warehouse and appending them in order."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.stamps import date_from_text, is_bad_date_text
from ordermart.schemas import FACT_DATE_COLUMNS, LOAD_ORDER, added_columns
from ordermart.sources import warehouse
from ordermart.sources.added_columns import widen
from ordermart.sources.staged_zone import replace_load

log = logging.getLogger(__name__)

QUARANTINE_COLUMNS = ("sales_order_id", "batch_ts", "column_name", "bad_value")


def bad_fact_dates(fact: DataFrame) -> DataFrame:
    """(sales_order_id, batch_ts, column_name, bad_value) for each malformed date text."""
    present = [c for c in FACT_DATE_COLUMNS if c in fact.columns]
    batch = F.col("batch_ts") if "batch_ts" in fact.columns else F.lit(None).cast("timestamp_ntz")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value"))
                      for c in present])
    # most rows have none, and are left out before they are taken apart
    some = reduce(Column.__or__, (is_bad_date_text(F.col(c).cast("string")) for c in present), F.lit(False))
    return fact.where(some).select("sales_order_id", batch.alias("batch_ts"), F.explode(pairs).alias("p")) \
        .select("sales_order_id", "batch_ts", "p.column_name", "p.bad_value") \
        .where(is_bad_date_text(F.col("bad_value")))


def restore_temporal_types(fact: DataFrame, keep_bad_rows: bool = False) -> DataFrame:
    """The fact with its four date texts as DATE; times stay HH:mm:ss.ffffff text.

    Rows with a malformed date text are left out, unless keep_bad_rows, in
    which case the malformed value becomes null; either way callers record
    bad_fact_dates() in a quarantine table so nothing is lost silently.
    Absent columns are skipped.  Each text is parsed once; the parsed value
    serves both the check and the output.
    """
    present = [c for c in FACT_DATE_COLUMNS if c in fact.columns]
    parsed = fact.select("*", *[date_from_text(F.col(c)).alias(f"_date_{c}") for c in present])
    if not keep_bad_rows:
        bad = F.lit(False)
        for c in present:
            bad = bad | is_bad_date_text(F.col(c), F.col(f"_date_{c}"))
        parsed = parsed.where(~bad)
    return parsed.select(*[F.col(f"_date_{c}").alias(c) if c in present else F.col(c)
                           for c in fact.columns])


def write_quarantine(bad: DataFrame, root: str, load_id: str | None = None) -> None:
    """Record flagged rows in the quarantine table.

    With a load_id they replace what that load recorded before, so running a
    load again records its rows once; otherwise rows are appended.
    """
    if load_id:
        replace_load(bad, root, load_id)
    else:
        bad.write.mode("append").parquet(root)


def load_tables(star: dict[str, DataFrame], warehouse_root: str, quarantine_root: str,
                load_id: str, replace_batches: bool = True) -> list[str]:
    """Append staged star tables to the warehouse: dimensions first, the fact last.

    Columns that a dimension has gained widen its warehouse table first.
    A table absent from `star` is skipped with a warning.  Fact dates are
    restored to DATE; malformed ones are loaded as null and recorded in the
    quarantine table with the offending column.
    """
    loaded = []
    for table in LOAD_ORDER:
        if table not in star:
            log.warning("%s is not in the staged manifest; skipping it", table)
            continue
        rows = star[table]
        rows = rows.drop("load_id")
        if table == "fact_sales_order":
            write_quarantine(bad_fact_dates(rows), quarantine_root, load_id)
            rows = restore_temporal_types(rows, keep_bad_rows=True)
        widen(rows.sparkSession, warehouse_root, table, added_columns(rows.columns, table))
        warehouse.append(rows, warehouse_root, table, replace_batches=replace_batches,
                         load_id=load_id)
        loaded.append(table)
    return loaded
