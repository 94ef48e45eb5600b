"""The staged zone: star tables as Parquet, one partition per load.

Layout: `<root>/<star_table>/load_id=<id>/part-*.parquet`, rows in star shape
plus their batch_ts.  A load is one batch (load_id is its batch id,
yyyyMMddTHHmmssffffff) or a numbered step of many batches (load_id is
`step-<number>`), so a month of five-minute batches makes a handful of
partitions rather than thousands.  Staging a load again replaces
only its own partition; a failed write raises.  A load whose table is empty
still gets a Parquet file holding only the schema, so every staged manifest
path exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.schemas import STAR_TABLES, added_columns, with_batch_ts
from ordermart.session import size_listing_to_cluster
from ordermart.sources.added_columns import known, widen, widened
from ordermart.sources.files import path_exists, write_empty_partitions


def staged_schema(table: str) -> T.StructType:
    return T.StructType(list(with_batch_ts(STAR_TABLES[table]).fields)
                        + [T.StructField("load_id", T.StringType(), True)])


def load_id_of_step(step: int) -> str:
    """The load of a numbered step, whatever batches it turns out to cover."""
    return f"step-{step:06d}"


#: Each row comes from one stored row, so tasks can write what they have read.
ROW_FOR_ROW = "fact_sales_order"


def replace_load(df: DataFrame, table_root: str, load_id: str, deal_out: bool = True) -> str:
    """Write `df` as the whole content of one load's folder; no rows leave an empty file.

    Without `deal_out`, every task writes the rows it has, and none move between tasks.
    """
    folder = f"{table_root}/load_id={load_id}"
    (df.hint("rebalance") if deal_out else df).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
    return folder


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write `df` partitioned by `column`, replacing only the partitions it carries."""
    writer = df.hint("rebalance", column).write.partitionBy(column)
    if path_exists(df.sparkSession, path):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        writer.mode("append").parquet(path)


def stage_table(df: DataFrame, root: str, table: str, load_id: str) -> str:
    """Stage star rows (with batch_ts) as one load; returns the load's folder."""
    added = added_columns(df.columns, table)
    widen(df.sparkSession, root, table, added)
    cols = [f.name for f in with_batch_ts(STAR_TABLES[table]).fields] + added
    return replace_load(df.select(*cols), f"{root}/{table}", load_id, deal_out=table != ROW_FOR_ROW)


def stage_by_batch(df: DataFrame, root: str, table: str) -> None:
    """Stage rows with one load per batch (load_id = the row's batch id)."""
    from ordermart.sources.raw_zone import batch_id_of
    cols = [f.name for f in with_batch_ts(STAR_TABLES[table]).fields]
    write_partitioned(df.select(*cols).withColumn("load_id", batch_id_of(F.col("batch_ts"))),
                      f"{root}/{table}", "load_id")


def stage_empty_batches(batches: DataFrame, root: str, table: str) -> int:
    """A schema-only file for the one-batch load of each batch_ts in `batches`."""
    from ordermart.sources.raw_zone import batch_id_of
    folders = batches.select(F.concat(F.lit(f"{root}/{table}/load_id="),
                                      batch_id_of(F.col("batch_ts"))).alias("folder"))
    return write_empty_partitions(folders, "parquet", with_batch_ts(STAR_TABLES[table]))


def staged_folder(root: str, table: str, load_id: str) -> str:
    return f"{root}/{table}/load_id={load_id}"


def read_staged(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every staged load of a star table; filter on load_id to prune."""
    size_listing_to_cluster(spark)
    return spark.read.schema(widened(staged_schema(table), known(spark, root, table))).parquet(f"{root}/{table}")


def table_of_staged_path(path: str) -> str:
    """The file stem a staged manifest path names: the table folder above load_id=."""
    parts = [p for p in path.rstrip("/").split("/") if p]
    return parts[-2] if parts[-1].startswith("load_id=") else parts[-1]


def read_staged_manifest(spark: SparkSession, paths: list[str]) -> dict[str, DataFrame]:
    """The staged tables a manifest lists, keyed by file stem; a missing path raises."""
    out = {}
    for path in paths:
        if not path_exists(spark, path):
            raise FileNotFoundError(f"staged file listed in the manifest does not exist: {path}")
        table = table_of_staged_path(path)
        base = path.rstrip("/").rsplit("/", 1)[0]
        schema = widened(staged_schema(table), known(spark, base.rsplit("/", 1)[0], table))
        out[table] = spark.read.schema(schema).option("basePath", base).parquet(path)
    return out
