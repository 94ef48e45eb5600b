"""The star schema's shapes: one sales-order fact and six source-fed dimensions.

Each function takes landed source rows and returns star rows.  Rows are never
de-duplicated here: a key landed twice yields two rows, as the warehouse keeps
history by appending.  If the input carries a batch_ts column it is kept as the
last column, so the same functions serve one batch or many batches at once.
Locations, designs, currencies and counterparties also keep the columns that their
source table gained since its schema was declared.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.currency import iso_4217, lookup_key
from ordermart.functions.stamps import split_timestamps
from ordermart.schemas import (DIM_COUNTERPARTY, DIM_CURRENCY, DIM_DESIGN, DIM_LOCATION,
                               DIM_STAFF, added_columns)

log = logging.getLogger(__name__)

AUDIT_COLUMNS = ("created_at", "last_updated")


def _batch(df: DataFrame) -> list:
    return [F.col("batch_ts")] if "batch_ts" in df.columns else []


def _empty_like(df: DataFrame, schema) -> DataFrame:
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.limit(0).select(*cols, *_batch(df))


def fact_sales_order(sales_order: DataFrame) -> DataFrame:
    """Fact rows: both audit stamps split into date and time text, staff renamed.

    Payment date comes before delivery date; both stay text here and are only
    turned into dates on the way into the warehouse.
    """
    split = split_timestamps(sales_order)
    return split.select(
        "sales_order_id", "created_date", "created_time", "last_updated_date",
        "last_updated_time", F.col("staff_id").alias("sales_staff_id"), "counterparty_id",
        "units_sold", "unit_price", "currency_id", "design_id", "agreed_payment_date",
        "agreed_delivery_date", "agreed_delivery_location_id", *_batch(sales_order))


def dim_location(address: DataFrame) -> DataFrame:
    """Every address row as a location: address_id becomes location_id; text untouched."""
    if "address_id" not in address.columns:
        log.error("address rows have no address_id column; no locations produced")
        return _empty_like(address, DIM_LOCATION)
    return address.select(F.col("address_id").alias("location_id"),
                          *[f.name for f in DIM_LOCATION.fields[1:]],
                          *added_columns(address.columns, "address"), *_batch(address))


def dim_design(design: DataFrame) -> DataFrame:
    """Every design row without its audit stamps."""
    return design.select(*[f.name for f in DIM_DESIGN.fields],
                         *added_columns(design.columns, "design"), *_batch(design))


def dim_staff(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Staff rows with department_name and location of their department.

    `departments` must hold one row per department_id (a current or as-of
    snapshot).  A null or unknown department gives nulls and keeps the row.
    """
    lookup = departments.select("department_id", "department_name", "location")
    return staff.join(lookup, "department_id", "left").select(
        *[f.name for f in DIM_STAFF.fields], *_batch(staff))


ADDRESS_FIELDS = ("address_line_1", "address_line_2", "district", "city", "postal_code",
                  "country", "phone")


def legal_address_columns(prefix: str = "") -> list:
    names = [f.name for f in DIM_COUNTERPARTY.fields[2:]]
    return [F.col(prefix + src).alias(dst) for src, dst in zip(ADDRESS_FIELDS, names)]


def dim_counterparty(counterparty: DataFrame, addresses: DataFrame) -> DataFrame:
    """Counterparty rows with their legal address fields under counterparty_legal_ names.

    `addresses` must hold one row per address_id.  The match is by key; a null
    or unknown legal_address_id gives nulls.  Contacts and stamps are dropped.
    """
    lookup = addresses.select(F.col("address_id").alias("_addr_id"),
                              *[F.col(c).alias("_a_" + c) for c in (*ADDRESS_FIELDS, *added_columns(addresses.columns, "address"))])
    joined = counterparty.join(lookup, F.col("legal_address_id") == F.col("_addr_id"), "left")
    return joined.select("counterparty_id", "counterparty_legal_name",
                         *legal_address_columns("_a_"),
                         *added_to_counterparty(counterparty.columns, addresses.columns, "_a_"), *_batch(counterparty))


def added_to_counterparty(own: list[str], address: list[str], prefix: str) -> list:
    """Columns gained by the counterparties themselves, then those of their legal address (named `prefix` + name)."""
    kept = added_columns(own, "counterparty")
    taken = {*kept, *DIM_COUNTERPARTY.fieldNames()}
    return [F.col(c) for c in kept] + [F.col(prefix + c).alias(c) for c in added_columns(address, "address") if c not in taken]


def dim_currency(currency: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Currency rows with their ISO 4217 name, matched ignoring case.

    The code keeps its case and blanks; an unknown, empty, blank-led or null code
    gets a null name.  The name list is small and fixed, so it is broadcast.
    """
    if "currency_code" not in currency.columns:
        currency = currency.withColumn("currency_code", F.lit(None).cast("string"))
    names = names if names is not None else iso_4217(currency.sparkSession)
    joined = currency.join(F.broadcast(names), lookup_key(F.col("currency_code")) == F.col("alpha_3"),
                           "left")
    return joined.select(*[f.name for f in DIM_CURRENCY.fields],
                         *added_columns(currency.columns, "currency"), *_batch(currency))


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows in ascending key order, null keys last (a range-partitioned global sort)."""
    return df.orderBy(F.col(key).asc_nulls_last())
