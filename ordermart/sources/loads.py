"""Which load holds which batch.

Every load writes its rows into folders of its own.  Its last step records, for each
of its batches, that this load holds it.  Readers take a batch from the newest load
recorded for it and see nothing of any other: a load that stops half-way never shows,
and a batch loaded again replaces its earlier rows in all tables at once.

A record also keeps a digest of the source rows that the batch was made from, which
tells later runs whether the batch has changed since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.sources.growing import GrowingTable

COUNTS = ("fact_rows", "staff_rows", "counterparty_rows")

SCHEMA = T.StructType([
    T.StructField("batch_ts", T.TimestampNTZType()), T.StructField("load_id", T.StringType()),
    T.StructField("replaces_all", T.BooleanType()), T.StructField("digest", T.StringType()),
    *(T.StructField(c, T.LongType()) for c in COUNTS)])


def _records(spark: SparkSession, root: str) -> GrowingTable:
    return GrowingTable(spark, f"{root}/batch_loads", SCHEMA)


def new_load(spark: SparkSession, root: str) -> str:
    """A fresh load id, which sorts after all recorded ones."""
    newest = _records(spark, root).read().agg(F.max("load_id")).first()[0]
    return f"{int(newest.split('-')[0]) + 1 if newest else 1:08d}-{uuid.uuid4().hex[:12]}"


def record(root: str, load_id: str, batches: DataFrame, replaces_all: bool = False) -> None:
    """Make `load_id` the load that holds `batches` (batch_ts, and any of digest and the row counts).

    With `replaces_all`, no earlier load counts any more, whatever batches it holds.
    """
    given = {"load_id": F.lit(load_id), "replaces_all": F.lit(replaces_all)}
    rows = batches.select(*((given[f.name] if f.name in given else F.col(f.name) if f.name in batches.columns
                             else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMA.fields))
    _records(batches.sparkSession, root).append(rows.coalesce(1))


def history(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded load of every batch that still counts."""
    log = _records(spark, root).read()
    start = log.where("replaces_all").agg(F.max("load_id")).first()[0]
    return log.where(F.col("load_id") >= start) if start else log


def current(spark: SparkSession, root: str) -> DataFrame:
    """The newest record of each batch."""
    rest = [f.name for f in SCHEMA.fields if f.name != "batch_ts"]
    newest = history(spark, root).groupBy("batch_ts").agg(F.max(F.struct(*rest)).alias("r"))
    return newest.select("batch_ts", *(F.col(f"r.{c}").alias(c) for c in rest))


def is_recorded(spark: SparkSession, root: str) -> bool:
    """Whether `root` has any record; without one, readers take every row."""
    return bool(_records(spark, root)._folders()[1])


def only_current(rows: DataFrame, root: str) -> DataFrame:
    """Of `rows` (batch_ts, load_id, ...), those that the newest load of their batch wrote."""
    spark = rows.sparkSession
    if not is_recorded(spark, root):
        return rows
    held = current(spark, root).select("batch_ts", "load_id")
    return rows.join(held, ["batch_ts", "load_id"], "left_semi").select(*rows.columns)


def digests(landed: dict[str, DataFrame]) -> DataFrame:
    """`batch_ts, digest`: changes whenever a batch gains, loses or changes a row in any table.

    One pass over the rows; only sums per batch are shuffled.
    """
    parts = []
    for name, df in landed.items():
        values = [x for c in sorted(df.columns) if c != "batch_ts" for x in (F.col(c), F.col(c).isNull())]
        parts.append(df.select("batch_ts", F.xxhash64(F.lit(name), *values).cast("decimal(20,0)").alias("h")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("batch_ts").agg(F.concat_ws(":", F.count("*"), F.sum("h")).alias("digest"))


def changed(spark: SparkSession, root: str, batches: DataFrame) -> DataFrame:
    """Of `batches` (batch_ts, digest), those that no load holds in this state.

    Batches up to the time of a full reload are part of it.
    """
    held = current(spark, root)
    full = held.where("replaces_all").agg(F.max("batch_ts")).first()[0]
    if full is not None:
        from ordermart.functions.stamps import stamp
        batches = batches.where(F.col("batch_ts") > stamp(full))
    same = held.select("batch_ts", F.coalesce("digest", F.lit("")).alias("digest"))
    return batches.join(same, ["batch_ts", "digest"], "left_anti")
