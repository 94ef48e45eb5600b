"""Reading the operational source tables, from Parquet files or over JDBC.

The change filter is applied by the source: for Parquet it reaches the scan as
pushed filters (row groups are skipped by their min/max statistics); over JDBC
it becomes the WHERE clause of the database query, so unchanged rows never
leave the database.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans.shapes import in_window
from ordermart.schemas import SOURCE_TABLES
from ordermart.sources.splits import Split


def scan_parquet_source(spark: SparkSession, folder: str, table: str,
                        lo: dt.datetime | None = None, hi: dt.datetime | None = None) -> DataFrame:
    """A source table stored as `<folder>/<table>.parquet`: all rows, or those changed inside (lo, hi]."""
    return _changed(spark.read.schema(SOURCE_TABLES[table]).parquet(f"{folder}/{table}.parquet"), lo, hi)


def _changed(rows: DataFrame, lo: dt.datetime | None, hi: dt.datetime | None) -> DataFrame:
    """Rows with neither stamp belong to no window, but to the table: without bounds, nothing is left out."""
    return rows if lo is None and hi is None else rows.where(in_window(lo, hi))


def scan_jdbc_source(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                     lo: dt.datetime | None = None, hi: dt.datetime | None = None,
                     partition_column: str | None = None, lower_bound: int | None = None,
                     upper_bound: int | None = None, num_partitions: int | None = None,
                     splits: list[Split] | None = None) -> DataFrame:
    """A source table read over JDBC with its declared column types.

    With a numeric partition column and bounds the read is split into
    `num_partitions` parallel range queries of equal width; `splits` (see
    `splits.even_splits`) give ranges of equal row counts instead.  The change filter is a plain
    comparison on the stamps, which the JDBC source pushes into the query.
    """
    schema = SOURCE_TABLES[table]
    source_cols = [f for f in schema.fields if f.name != "batch_ts"]
    custom = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source_cols)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("customSchema", custom).option("preferTimestampNTZ", "true")
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column and num_partitions:
        reader = reader.option("partitionColumn", partition_column) \
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound)) \
            .option("numPartitions", str(num_partitions))
    rows = reader.jdbc(url, table, predicates=[s.predicate for s in splits]) if splits else reader.load()
    return _changed(rows.select(*[f.name for f in source_cols]), lo, hi)
