"""A star whose fact rows name the dimension versions in force when they were landed.

An append-only star keeps every version of a dimension row, so a join by key alone
repeats an order once per version.  Here each dimension holds one row per key and
`version`, the batch that brought it, and each fact row carries the versions of all
five dimensions; a join by key and version adds at most one row.

A staff member's dimension row changes with its own row and with its department's, a
counterparty's with its own and with its legal address's; either starts a version.

    <root>/dim_*/              one row per key and version; `valid_until` is the key's next version
    <root>/fact_sales_order/   one row per landed order row
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import star
from ordermart.operators.versions import as_of, effective_versions
from ordermart.schemas import SOURCE_TABLES

#: Dimension: its key, the fact's key for it, and the fact's column for its version.
VERSIONED = {
    "dim_staff": ("staff_id", "sales_staff_id", "staff_version"),
    "dim_counterparty": ("counterparty_id", "counterparty_id", "counterparty_version"),
    "dim_currency": ("currency_id", "currency_id", "currency_version"),
    "dim_design": ("design_id", "design_id", "design_version"),
    "dim_location": ("location_id", "agreed_delivery_location_id", "location_version"),
}


def _with_lookup(rows: DataFrame, key: str, reference: str, lookup: DataFrame, lookup_key: str,
                 columns: tuple[str, ...]) -> DataFrame:
    """Versions of `rows`, split wherever the `lookup` row that `reference` names changes.

    The lookup's `columns` get a leading underscore; they are null while it has no row.
    """
    found = effective_versions(lookup, [lookup_key]).select(
        F.col(lookup_key).alias("_key"), *(F.col(c).alias(f"_{c}") for c in columns),
        F.col("valid_from").alias("_from"), F.col("valid_until").alias("_until"))
    absent = found.groupBy("_key").agg(F.min("_from").alias("_until"))  # up to the first version
    found = found.unionByName(absent, allowMissingColumns=True)
    own = effective_versions(rows, [key])

    def before(start: str, end: str):  # a null start or end is open
        return F.col(start).isNull() | F.col(end).isNull() | (F.col(start) < F.col(end))

    meet = (F.col(reference) == F.col("_key")) & before("_from", "valid_until") & before("valid_from", "_until")
    return own.join(found, meet, "left") \
        .withColumn("valid_from", F.greatest("valid_from", "_from")) \
        .withColumn("valid_until", F.least("valid_until", "_until"))


def dimension_versions(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five dimensions with one row per key and version."""
    staff = _with_lookup(tables["staff"], "staff_id", "department_id", tables["department"], "department_id",
                         ("department_name", "location"))
    counterparty = _with_lookup(tables["counterparty"], "counterparty_id", "legal_address_id",
                                tables["address"], "address_id", star.ADDRESS_FIELDS)
    span = ("valid_from", "valid_until")
    shaped = {
        "dim_staff": staff.select("staff_id", "first_name", "last_name", F.col("_department_name").alias("department_name"),
                                  F.col("_location").alias("location"), "email_address", *span),
        "dim_counterparty": counterparty.select("counterparty_id", "counterparty_legal_name", *star.legal_address_columns("_"), *span),
        # these shapes pass on columns that they don't know, here the span
        "dim_currency": star.dim_currency(effective_versions(tables["currency"], ["currency_id"]).drop("batch_ts")),
        "dim_design": star.dim_design(effective_versions(tables["design"], ["design_id"]).drop("batch_ts")),
        "dim_location": star.dim_location(effective_versions(tables["address"], ["address_id"]).drop("batch_ts")),
    }
    return {name: df.withColumnRenamed("valid_from", "version") for name, df in shaped.items()}


def store_versioned_star(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> None:
    """Write the dimensions, then the fact with the versions in force at each row's batch."""
    fact = star.fact_sales_order(tables["sales_order"])
    for name, df in dimension_versions(tables).items():
        df.write.parquet(f"{root}/{name}")
        key, fact_key, version = VERSIONED[name]
        spans = spark.read.schema(df.schema).parquet(f"{root}/{name}").select(key, F.col("version").alias("valid_from"), "valid_until")
        fact = as_of(fact, spans, F.col(fact_key), key, "batch_ts", prefix="_") \
            .withColumn(version, F.col("_valid_from")).drop(f"_{key}", "_valid_from", "_valid_until")
    fact.write.parquet(f"{root}/fact_sales_order")


def _in_force(table: str, key: str) -> str:
    """One row per key and batch: the one with the largest last_updated."""
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in ("last_updated", *SOURCE_TABLES[table].fieldNames()))
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key}, batch_ts ORDER BY {ties}) = 1)"


FACT_VERSIONS_SQL = f"""
SELECT o.sales_order_id, o.batch_ts, greatest(s.batch_ts, d.batch_ts) AS staff_version,
       greatest(c.batch_ts, a.batch_ts) AS counterparty_version, u.batch_ts AS currency_version,
       g.batch_ts AS design_version, l.batch_ts AS location_version
FROM sales_order o
ASOF LEFT JOIN {_in_force('staff', 'staff_id')} s ON o.staff_id = s.staff_id AND o.batch_ts >= s.batch_ts
ASOF LEFT JOIN {_in_force('department', 'department_id')} d ON s.department_id = d.department_id AND o.batch_ts >= d.batch_ts
ASOF LEFT JOIN {_in_force('counterparty', 'counterparty_id')} c ON o.counterparty_id = c.counterparty_id AND o.batch_ts >= c.batch_ts
ASOF LEFT JOIN {_in_force('address', 'address_id')} a ON c.legal_address_id = a.address_id AND o.batch_ts >= a.batch_ts
ASOF LEFT JOIN {_in_force('currency', 'currency_id')} u ON o.currency_id = u.currency_id AND o.batch_ts >= u.batch_ts
ASOF LEFT JOIN {_in_force('design', 'design_id')} g ON o.design_id = g.design_id AND o.batch_ts >= g.batch_ts
ASOF LEFT JOIN {_in_force('address', 'address_id')} l ON o.agreed_delivery_location_id = l.address_id AND o.batch_ts >= l.batch_ts
"""
