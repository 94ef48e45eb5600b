"""Extraction, transformation and load, each working from the paths that the one before hands it.

Every batch has fourteen paths: seven landed tables, named by extraction, and seven
star tables, named by transformation, in the same time folder:

    data/by time/YYYY/MM-MonthName/DD/HH:mm:ss.ffffff/sales_order
    data/by time/YYYY/MM-MonthName/DD/HH:mm:ss.ffffff/fact_sales_order.parquet

A stage stores its paths, with their row counts, after the data; the next one reads
them back and takes nothing that they do not list.  A listed path without a data set
stops it.  Many batches pass a stage at once; each path stands for one batch's rows of
one table inside the files that hold them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.stamps import stamp
from ordermart.plans import pipeline
from ordermart.schemas import SOURCE_TABLES, STAR_TABLES
from ordermart.sources import loads, raw_zone
from ordermart.sources.growing import GrowingTable

SCHEMA = T.StructType([T.StructField("batch_ts", T.TimestampNTZType()), T.StructField("stage", T.StringType()),
                       T.StructField("path", T.StringType()), T.StructField("row_count", T.LongType()),
                       T.StructField("number", T.LongType())])


def _stored(spark: SparkSession, zones: pipeline.Zones) -> GrowingTable:
    return GrowingTable(spark, f"{zones.control}/paths", SCHEMA)


def paths(spark: SparkSession, zones: pipeline.Zones) -> DataFrame:
    """`batch_ts, stage, path, row_count` as each batch's latest run left them."""
    newest = _stored(spark, zones).read().groupBy("batch_ts", "stage", "path").agg(F.max_by("row_count", "number").alias("row_count"))
    return newest.select("batch_ts", "stage", "path", "row_count")


def _hand_over(spark: SparkSession, zones: pipeline.Zones, stage: str, batches: DataFrame, tables: dict[str, DataFrame],
               suffix: str) -> DataFrame:
    """Store the paths of all `tables` for each of `batches`, and return them."""
    counts = reduce(DataFrame.unionByName, (df.groupBy("batch_ts").agg(F.count("*").alias("row_count")).withColumn("t", F.lit(name))
                                            for name, df in tables.items()))
    every = batches.select("batch_ts", F.explode(F.array(*map(F.lit, tables))).alias("t"))
    number = (_stored(spark, zones).read().agg(F.max("number")).first()[0] or 0) + 1
    rows = every.join(counts, ["batch_ts", "t"], "left").select(
        "batch_ts", F.lit(stage).alias("stage"),
        F.concat(raw_zone.manifest_path(F.col("batch_ts"), F.col("t")), F.lit(suffix)).alias("path"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), F.lit(number).cast("long").alias("number"))
    _stored(spark, zones).append(rows)
    return _stored(spark, zones).read().where(F.col("number") == number).drop("number")


def extract(spark: SparkSession, tables: dict[str, DataFrame], zones: pipeline.Zones, batches: DataFrame) -> DataFrame:
    """Land the rows of whole days of `batches` (batch_ts) and hand on their paths, those of tables without rows too."""
    for name, df in tables.items():
        raw_zone.land_days(df, zones.raw, name, batches)
    return _hand_over(spark, zones, "extract", batches, tables, "")


def read_listed(spark: SparkSession, zones: pipeline.Zones, listed: DataFrame) -> dict[str, DataFrame]:
    """The landed rows that the paths in `listed` name, by table; a path without a data set raises."""
    named = listed.select(raw_zone.manifest_table(F.col("path")).alias("t"), raw_zone.manifest_batch_ts(F.col("path")).alias("batch_ts")) \
        .withColumn("batch_id", raw_zone.batch_id_of(F.col("batch_ts")))
    days = [r.day for r in named.select(F.substring("batch_id", 1, 8).alias("day")).distinct().collect()]  # one row per day
    out = {}
    for table in SOURCE_TABLES:
        wanted = named.where(F.col("t") == table).select("batch_id").distinct()
        missing = wanted.join(raw_zone.landed_batches(spark, zones.raw, table, days), "batch_id", "left_anti").first()
        if missing:
            raise FileNotFoundError(f"no data set of {table} for the listed batch {missing.batch_id}")
        rows = raw_zone.read_raw(spark, zones.raw, table, days).join(wanted, "batch_id", "left_semi")
        out[table] = raw_zone.decode(rows, table)
    return out


def transform(spark: SparkSession, zones: pipeline.Zones, listed: DataFrame, calendar_start: dt.date | None = None) -> DataFrame:
    """Stage the star of the batches whose landed paths are `listed`, and hand on the paths of the star tables."""
    landed = read_listed(spark, zones, listed)
    batches = listed.select("batch_ts").distinct()
    with_digests = batches.join(loads.digests(landed), "batch_ts", "left").fillna("", ["digest"])
    load_id = pipeline.stage_batches(spark, landed, zones, with_digests, calendar_start)
    return _hand_over(spark, zones, "transform", batches, {t: pipeline.staged_load(spark, zones, load_id, t) for t in STAR_TABLES}, ".parquet")


def load(spark: SparkSession, zones: pipeline.Zones, listed: DataFrame) -> list[str]:
    """Load the staged star tables that `listed` names, dimensions first; the batches' earlier rows are replaced.

    A table that `listed` leaves out is skipped with a warning.
    """
    name = F.regexp_replace(raw_zone.manifest_table(F.col("path")), r"\.parquet$", "")
    named = listed.select("batch_ts", name.alias("t"))
    held = named.select("batch_ts", "t").join(loads.current(spark, zones.staged), "batch_ts", "left")
    missing = held.where("load_id IS NULL").first()
    if missing:
        raise FileNotFoundError(f"no staged data set of {missing.t} for the listed batch {missing.batch_ts}")
    by_load: dict[str, set[str]] = {}
    for r in held.select("load_id", "t").distinct().collect():  # one row for each load and table
        by_load.setdefault(r.t, set()).add(r.load_id)
    tables = {}
    for table, load_ids in by_load.items():
        rows = reduce(DataFrame.unionByName, (pipeline.staged_load(spark, zones, i, table) for i in sorted(load_ids)))
        wanted = held.where(F.col("t") == table).select("batch_ts", "load_id")
        tables[table] = rows.join(wanted, ["batch_ts", "load_id"], "left_semi").select(*rows.columns)
    batches = held.dropDuplicates(["batch_ts"]).drop("load_id", "replaces_all", "t")
    return pipeline.load_batches(spark, tables, zones, batches)


def run(spark: SparkSession, tables: dict[str, DataFrame], zones: pipeline.Zones, step_days: int = 7) -> DataFrame:
    """Carry every batch in `tables` through the three stages, some whole days at a time; returns all paths."""
    stamps = reduce(DataFrame.unionByName, (df.select("batch_ts") for df in tables.values())).distinct()
    days = sorted(r.day for r in stamps.select(F.to_date("batch_ts").alias("day")).distinct().collect())  # one row per day
    for i in range(0, len(days), step_days):
        lo, hi = (dt.datetime.combine(day, dt.time()) for day in (days[i], days[min(i + step_days, len(days)) - 1] + dt.timedelta(days=1)))
        inside = (F.col("batch_ts") >= stamp(lo)) & (F.col("batch_ts") < stamp(hi))
        landed = extract(spark, {t: df.where(inside) for t, df in tables.items()}, zones, stamps.where(inside))
        load(spark, zones, transform(spark, zones, landed))
    return paths(spark, zones)
