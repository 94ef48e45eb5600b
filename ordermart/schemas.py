"""Explicit schemas of the source tables, the raw zone and the star schema.

Every column is nullable.  Stamps are zone-less microsecond timestamps.  Every
file read in the library goes through one of these schemas, so nothing is
inferred and an empty batch still has its full set of columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()
BIGINT = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
MONEY = T.DecimalType(10, 2)
DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AUDIT = (("created_at", NTZ), ("last_updated", NTZ))

# Source tables, columns in source order.  batch_ts is the extraction time of the
# batch that landed the row (the upper bound of its extraction window).
SALES_ORDER = _struct(
    ("sales_order_id", BIGINT), *AUDIT, ("design_id", BIGINT), ("staff_id", BIGINT),
    ("counterparty_id", BIGINT), ("units_sold", BIGINT), ("unit_price", MONEY),
    ("currency_id", BIGINT), ("agreed_delivery_date", STRING),
    ("agreed_payment_date", STRING), ("agreed_delivery_location_id", BIGINT),
    ("batch_ts", NTZ))
STAFF = _struct(
    ("staff_id", BIGINT), ("first_name", STRING), ("last_name", STRING),
    ("department_id", BIGINT), ("email_address", STRING), *AUDIT, ("batch_ts", NTZ))
DEPARTMENT = _struct(
    ("department_id", BIGINT), ("department_name", STRING), ("location", STRING),
    ("manager", STRING), *AUDIT, ("batch_ts", NTZ))
COUNTERPARTY = _struct(
    ("counterparty_id", BIGINT), ("counterparty_legal_name", STRING),
    ("legal_address_id", BIGINT), ("commercial_contact", STRING),
    ("delivery_contact", STRING), *AUDIT, ("batch_ts", NTZ))
ADDRESS = _struct(
    ("address_id", BIGINT), ("address_line_1", STRING), ("address_line_2", STRING),
    ("district", STRING), ("city", STRING), ("postal_code", STRING),
    ("country", STRING), ("phone", STRING), *AUDIT, ("batch_ts", NTZ))
DESIGN = _struct(
    ("design_id", BIGINT), ("created_at", NTZ), ("design_name", STRING),
    ("file_location", STRING), ("file_name", STRING), ("last_updated", NTZ),
    ("batch_ts", NTZ))
CURRENCY = _struct(
    ("currency_id", BIGINT), ("currency_code", STRING), *AUDIT, ("batch_ts", NTZ))

# Extraction control records and the pipeline's own log lines.
EXTRACT_RUNS = _struct(
    ("run_id", BIGINT), ("window_lo", NTZ), ("window_hi", NTZ), ("finished_at", NTZ),
    ("status", STRING), ("manifest", T.ArrayType(STRING, True)))
STAGE_LOG = _struct(("ts", NTZ), ("stage", STRING), ("message", STRING))

# The seven source tables in extraction order, with their schema and key.
SOURCE_TABLES: dict[str, T.StructType] = {
    "counterparty": COUNTERPARTY,
    "currency": CURRENCY,
    "department": DEPARTMENT,
    "design": DESIGN,
    "staff": STAFF,
    "sales_order": SALES_ORDER,
    "address": ADDRESS,
}
SOURCE_KEYS: dict[str, str] = {
    "counterparty": "counterparty_id",
    "currency": "currency_id",
    "department": "department_id",
    "design": "design_id",
    "staff": "staff_id",
    "sales_order": "sales_order_id",
    "address": "address_id",
}
DIMENSION_SOURCES = ("staff", "department", "counterparty", "address", "design", "currency")

ALL_TABLES: dict[str, T.StructType] = {
    **SOURCE_TABLES, "extract_runs": EXTRACT_RUNS, "stage_log": STAGE_LOG}

# Star schema as staged (dates and times as text).
FACT_SALES_ORDER = _struct(
    ("sales_order_id", BIGINT), ("created_date", STRING), ("created_time", STRING),
    ("last_updated_date", STRING), ("last_updated_time", STRING),
    ("sales_staff_id", BIGINT), ("counterparty_id", BIGINT), ("units_sold", BIGINT),
    ("unit_price", MONEY), ("currency_id", BIGINT), ("design_id", BIGINT),
    ("agreed_payment_date", STRING), ("agreed_delivery_date", STRING),
    ("agreed_delivery_location_id", BIGINT))
DIM_STAFF = _struct(
    ("staff_id", BIGINT), ("first_name", STRING), ("last_name", STRING),
    ("department_name", STRING), ("location", STRING), ("email_address", STRING))
DIM_COUNTERPARTY = _struct(
    ("counterparty_id", BIGINT), ("counterparty_legal_name", STRING),
    ("counterparty_legal_address_line_1", STRING),
    ("counterparty_legal_address_line_2", STRING),
    ("counterparty_legal_district", STRING), ("counterparty_legal_city", STRING),
    ("counterparty_legal_postal_code", STRING), ("counterparty_legal_country", STRING),
    ("counterparty_legal_phone_number", STRING))
DIM_LOCATION = _struct(
    ("location_id", BIGINT), ("address_line_1", STRING), ("address_line_2", STRING),
    ("district", STRING), ("city", STRING), ("postal_code", STRING),
    ("country", STRING), ("phone", STRING))
DIM_DESIGN = _struct(
    ("design_id", BIGINT), ("design_name", STRING), ("file_location", STRING),
    ("file_name", STRING))
DIM_CURRENCY = _struct(
    ("currency_id", BIGINT), ("currency_code", STRING), ("currency_name", STRING))
DIM_DATE = _struct(
    ("date_id", DATE), ("year", INT), ("month", INT), ("day", INT),
    ("day_of_week", INT), ("day_name", STRING), ("month_name", STRING),
    ("quarter", INT))

STAR_TABLES: dict[str, T.StructType] = {
    "fact_sales_order": FACT_SALES_ORDER,
    "dim_staff": DIM_STAFF,
    "dim_counterparty": DIM_COUNTERPARTY,
    "dim_location": DIM_LOCATION,
    "dim_design": DIM_DESIGN,
    "dim_currency": DIM_CURRENCY,
    "dim_date": DIM_DATE,
}

# Warehouse load order: dimensions first, the fact last, so a reader never sees
# a fact row before the dimension rows of its batch.
LOAD_ORDER = ("dim_counterparty", "dim_currency", "dim_date", "dim_design",
              "dim_location", "dim_staff", "fact_sales_order")

# The fact's date columns that become DATE in the warehouse.
FACT_DATE_COLUMNS = ("created_date", "last_updated_date", "agreed_payment_date",
                     "agreed_delivery_date")


# Dimensions that take over columns which their source table gains later.
WIDENED_BY = {"address": "dim_location", "design": "dim_design", "currency": "dim_currency",
              "counterparty": "dim_counterparty"}


def added_columns(columns: list[str], table: str) -> list[str]:
    """Of `columns`, those that a source or star table has gained since its schema was declared.

    Staff, departments, orders and the calendar take over none.  Names that the
    dimension uses itself, or that begin with an underscore, are not taken either.
    """
    pair = next((p for p in WIDENED_BY.items() if table in p), None)
    if pair is None:
        return []
    declared = {*SOURCE_TABLES[pair[0]].fieldNames(), *STAR_TABLES[pair[1]].fieldNames(), "load_id"}
    return [c for c in columns if c not in declared and not c.startswith(("_", "batch_"))]


def with_batch_ts(schema: T.StructType) -> T.StructType:
    """The schema plus a trailing batch_ts column, as staged per batch."""
    return T.StructType(list(schema.fields) + [T.StructField("batch_ts", NTZ, True)])
