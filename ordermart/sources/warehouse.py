"""The warehouse: append-only star tables.

By default each table is a Parquet dataset under one root folder, partitioned
by load_id (one partition per load: a batch, or a step of batches, as in the
staged zone); a JDBC database can be used instead.  Appends match columns by
name, create an absent table and reject a column the table lacks before
anything is written; `added_columns` widens a table beforehand.  `loads` records which load holds which batch; a batch
loaded again is read from its newest load only.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.session import size_listing_to_cluster
from ordermart.sources import loads
from ordermart.sources.added_columns import known, widened
from ordermart.sources.files import path_exists
from ordermart.sources.staged_zone import ROW_FOR_ROW, replace_load

log = logging.getLogger(__name__)


class UnknownColumnError(ValueError):
    """The frame carries a column the warehouse table does not have."""


class ColumnTypeError(ValueError):
    """The frame carries a column in another type than the warehouse table."""


def table_path(root: str, table: str) -> str:
    return f"{root}/{table}"


def table_schema(spark: SparkSession, root: str, table: str) -> T.StructType | None:
    """The table's schema; None while it does not exist or holds no file yet."""
    from pyspark.errors import AnalysisException
    path = table_path(root, table)
    if not path_exists(spark, path):
        return None
    try:
        return widened(spark.read.parquet(path).schema, known(spark, root, table))
    except AnalysisException:
        return None


def check_columns(df: DataFrame, existing: T.StructType | None, table: str) -> None:
    if existing is None:
        return
    known = {f.name for f in existing.fields}
    unknown = [c for c in df.columns if c not in known]
    if unknown:
        raise UnknownColumnError(f"{table} has no column(s) {unknown}")
    types = {f.name: f.dataType for f in existing.fields}
    other = [f"{f.name} ({f.dataType.simpleString()} for {types[f.name].simpleString()})"
             for f in df.schema.fields if f.name != "load_id" and f.dataType != types[f.name] and not isinstance(f.dataType, T.NullType)]
    if other:
        raise ColumnTypeError(f"{table} has other types in column(s) {', '.join(other)}")


def append(df: DataFrame, root: str, table: str, replace_batches: bool = False,
           load_id: str = "append") -> None:
    """Append rows (which carry batch_ts) to a warehouse table as load `load_id`.

    Columns are matched by name.  With replace_batches the load replaces an
    earlier run of the same load; otherwise rows are added without any
    de-duplication.  If `df` carries a load_id column it is used instead.
    """
    spark = df.sparkSession
    existing = table_schema(spark, root, table)
    rows = df if "load_id" in df.columns else df.withColumn("load_id", F.lit(load_id))
    check_columns(rows, existing, table)
    if existing is not None:
        rows = rows.select(*[F.col(f.name) if f.name in rows.columns
                             else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in existing.fields])
    if replace_batches and "load_id" not in df.columns:
        replace_load(rows.drop("load_id"), table_path(root, table), load_id, deal_out=table != ROW_FOR_ROW)
    else:
        rows.hint("rebalance", "load_id").write.partitionBy("load_id").mode("append").parquet(table_path(root, table))


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows that count: each batch's from the newest load that holds it."""
    return loads.only_current(stored(spark, root, table), root)


def stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every stored row, those of replaced and unfinished loads included."""
    size_listing_to_cluster(spark)
    files = spark.read.parquet(table_path(root, table))
    added = known(spark, root, table)
    return spark.read.schema(widened(files.schema, added)).parquet(table_path(root, table)) if added else files


def row_counts(spark: SparkSession, root: str, tables) -> DataFrame:
    """(table_name, row_count) per table; an absent or empty table counts 0."""
    parts = []
    for table in tables:
        if table_schema(spark, root, table) is not None:
            parts.append(read(spark, root, table).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(table).alias("table_name"), "row_count"))
        else:
            parts.append(spark.range(1).select(F.lit(table).alias("table_name"),
                                               F.lit(0).cast("bigint").alias("row_count")))
    return reduce(DataFrame.unionByName, parts)


def batch_counts(spark: SparkSession, root: str, table: str) -> DataFrame:
    """(batch_ts, row_count) of one warehouse table."""
    return read(spark, root, table).groupBy("batch_ts").agg(F.count(F.lit(1)).alias("row_count"))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                truncate_first: bool = False) -> None:
    """Append to (or, with truncate_first, replace the rows of) a JDBC table.

    Spark commits JDBC writes per partition, so a failed append may leave part
    of its rows; a replay then adds them again (at-least-once).
    """
    writer = df.drop("load_id").write.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        writer = writer.option(key, value)
    if truncate_first:
        writer.option("truncate", "true").mode("overwrite").save()
    else:
        writer.mode("append").save()
