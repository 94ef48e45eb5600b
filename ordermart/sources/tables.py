"""Source tables stored as Parquet, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordermart.schemas import ALL_TABLES


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read `<folder>/<name>.parquet` with an explicit schema, columns in source order."""
    schema = schema or ALL_TABLES[name]
    return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}
