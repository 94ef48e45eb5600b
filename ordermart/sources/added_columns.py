"""Columns that a source table has gained since its schema was declared.

Each zone keeps a list of them, by table.  It only grows: writers add the names that they
meet, readers ask for all of them, and rows written before a column came show null.  The
columns travel as text, unchanged, until they are declared in `schemas`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.sources.files import child_names
from ordermart.sources.growing import GrowingTable

SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType())])


def known(spark: SparkSession, root: str, table: str) -> list[str]:
    """The columns that `table` has gained in the zone at `root`."""
    if not child_names(spark, f"{root}/_added_columns"):
        return []
    rows = GrowingTable(spark, f"{root}/_added_columns", SCHEMA).read().where(F.col("table_name") == table)
    return sorted({r.column_name for r in rows.collect()})  # one row per column


def widen(spark: SparkSession, root: str, table: str, names: list[str]) -> list[str]:
    """Add `names` to the columns of `table`; returns all that it has gained."""
    if not names:
        return known(spark, root, table)
    before = known(spark, root, table)
    if new := [(table, n) for n in names if n not in before]:
        GrowingTable(spark, f"{root}/_added_columns", SCHEMA).append(spark.createDataFrame(new, SCHEMA).coalesce(1))
    return sorted({*before, *names})


def widened(schema: T.StructType, names: list[str]) -> T.StructType:
    """The schema with those of `names` that it lacks, as text."""
    return T.StructType([*schema.fields, *(T.StructField(n, T.StringType()) for n in names if n not in schema.fieldNames())])


def completed(rows: DataFrame, names: list[str]) -> DataFrame:
    """The rows with all of `names`, null where they lack one."""
    return rows.select("*", *(F.lit(None).cast("string").alias(n) for n in names if n not in rows.columns))
