"""The raw zone: each change set landed as JSON Lines under its batch time.

Layout: `<root>/<table>/batch_year=YYYY/batch_month=MM-MonthName/batch_day=DD/
batch_id=yyyyMMddTHHmmssffffff/part-*.json.gz`.  Partitioning by the batch time
lets a reader prune to one batch (or a range of batch ids, which sort as
text).  Files hold a record per line and are compressed; a large batch has several, so
that tasks share it.  A `splittable` landing stays plain text, which tasks can split at
any line.  Rows are written encoded (stamps as six-digit-fraction text, money as doubles) with explicit
nulls, and read back through an explicit schema, failing on malformed records.

The layout the extraction manifests use (`data/by time/YYYY/MM-MonthName/DD/
HH:mm:ss.ffffff/<table>`) names the same batch; `manifest_path` renders it and
`folder_of_manifest_path` maps it back to a partition.

A day's batches can be merged into few files (see `merged_days`).  Columns that a source
table gained since its schema was declared are landed as text (see `added_columns`).
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.stamps import encode_for_json, encoded_schema, stamp
from ordermart.schemas import SOURCE_KEYS, SOURCE_TABLES, added_columns
from ordermart.session import size_listing_to_cluster, small_partitions_apart
from ordermart.sources.added_columns import known, widen, widened
from ordermart.sources.files import child_names, matching, path_exists, write_empty_partitions
from ordermart.sources.merged_days import by_day, json_writer, merged_days, note_landed, write_days

log = logging.getLogger(__name__)

PARTITIONS = ("batch_year", "batch_month", "batch_day", "batch_id")
BATCH_ID_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"

#: Rows of one batch that a single task lands.  Each takes hundreds of bytes while the task sorts them by folder.
TASK_ROWS = 500_000
#: Rows in a piece of a larger batch.
PIECE_ROWS = 100_000


def partition_columns(ts: Column) -> list[Column]:
    """batch_year, batch_month (09-September), batch_day and batch_id of a batch time."""
    return [F.date_format(ts, "yyyy").alias("batch_year"),
            F.date_format(ts, "MM-MMMM").alias("batch_month"),
            F.date_format(ts, "dd").alias("batch_day"),
            F.date_format(ts, BATCH_ID_FORMAT).alias("batch_id")]


def batch_id_of(ts: Column) -> Column:
    return F.date_format(ts, BATCH_ID_FORMAT)


def python_batch_id(ts: dt.datetime) -> str:
    return ts.strftime("%Y%m%dT%H%M%S%f")


def partition_folder(root: str, table: str, ts: dt.datetime) -> str:
    """The folder of one table's change set for the batch landed at `ts`."""
    return (f"{root}/{table}/batch_year={ts:%Y}/batch_month={ts:%m-%B}/batch_day={ts:%d}/"
            f"batch_id={python_batch_id(ts)}")


def partition_folder_col(root: str, table: Column, ts: Column) -> Column:
    return F.concat(F.lit(root + "/"), table, F.lit("/batch_year="), F.date_format(ts, "yyyy"),
                    F.lit("/batch_month="), F.date_format(ts, "MM-MMMM"),
                    F.lit("/batch_day="), F.date_format(ts, "dd"),
                    F.lit("/batch_id="), batch_id_of(ts))


def manifest_path(ts: Column, table: Column) -> Column:
    """The manifest's name for a batch: data/by time/YYYY/MM-MonthName/DD/HH:mm:ss.ffffff/table."""
    return F.concat(F.lit("data/by time/"), F.date_format(ts, "yyyy/MM-MMMM/dd/HH:mm:ss.SSSSSS"),
                    F.lit("/"), table)


def path_in_manifest(table: str, ts: dt.datetime) -> str:
    """`manifest_path` of one batch."""
    return f"data/by time/{ts:%Y/%m-%B/%d/%H:%M:%S.%f}/{table}"


def folder_of_manifest_path(root: str, path: str) -> str:
    """The partition folder of the batch that a manifest path names."""
    when, _, table = path.removeprefix("data/by time/").rpartition("/")
    return partition_folder(root, table, dt.datetime.strptime(when, "%Y/%m-%B/%d/%H:%M:%S.%f"))


def manifest_table(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def manifest_batch_ts(path: Column) -> Column:
    """The batch time named by a manifest path (its four time segments)."""
    parts = F.split(path, "/")
    text = F.concat(F.element_at(parts, -5), F.lit("-"),
                    F.substring(F.element_at(parts, -4), 1, 2), F.lit("-"),
                    F.element_at(parts, -3), F.lit(" "), F.element_at(parts, -2))
    return F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))


def raw_schema(table: str) -> T.StructType:
    """Schema of landed rows: encoded source columns, batch_ts text, partition columns."""
    enc = encoded_schema(SOURCE_TABLES[table])
    return T.StructType(list(enc.fields) + [T.StructField(p, T.StringType(), True) for p in PARTITIONS])


def _stored_schema(spark: SparkSession, root: str, table: str) -> T.StructType:
    """`raw_schema` and the columns that the landed table has gained."""
    return widened(raw_schema(table), known(spark, root, table))


def _landed_columns(df: DataFrame, root: str, table: str) -> list[Column]:
    """The declared columns of `df`, and those that the source has gained, which the zone takes note of."""
    added = added_columns(df.columns, table)
    widen(df.sparkSession, root, table, added)
    return [F.col(f.name) for f in SOURCE_TABLES[table].fields] + [F.col(c).cast("string").alias(c) for c in added]


def _json_writer(df: DataFrame, splittable: bool = False):
    return json_writer(df).option("compression", "none") if splittable else json_writer(df)


def land_change_set(df: DataFrame, root: str, table: str, batch_ts: dt.datetime) -> str:
    """Land one table's change set as the batch `batch_ts`; returns its folder.

    The write replaces that folder, so landing the same batch again leaves it
    once.  An empty change set still leaves an empty file.
    """
    from pyspark.sql import Observation
    folder = partition_folder(root, table, batch_ts)
    rows = df.drop("batch_ts").withColumn("batch_ts", stamp(batch_ts))
    rows = rows.select(*_landed_columns(rows, root, table))
    seen = Observation(f"land_{table}_{python_batch_id(batch_ts)}")
    _json_writer(encode_for_json(rows).observe(seen, F.count(F.lit(1)).alias("n"))) \
        .mode("overwrite").json(folder)
    if seen.get["n"] == 0:
        spark = df.sparkSession
        write_empty_partitions(spark.range(1).select(F.lit(folder).alias("folder")), "json")
    note_landed(df.sparkSession.range(1).select(F.lit(python_batch_id(batch_ts)).alias("batch_id")), root, table)
    return folder


def land_batches(df: DataFrame, root: str, table: str, splittable: bool = False) -> None:
    """Land many batches of one table at once, one partition per batch_ts.

    Dynamic partition overwrite replaces only the batches present in `df`, so
    a replayed batch is landed once.
    """
    target = f"{root}/{table}"
    writer = _json_writer(encoded_batches(df, root, table), splittable).partitionBy(*PARTITIONS)
    if path_exists(df.sparkSession, target):
        # Replace only the batches being landed.
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        # Nothing to replace yet: a plain append avoids per-partition overwrite work.
        writer = writer.mode("append")
    with small_partitions_apart(df.sparkSession):
        writer.json(target)
    note_landed(df.select(batch_id_of(F.col("batch_ts")).alias("batch_id")), root, table)


def encoded_batches(df: DataFrame, root: str, table: str) -> DataFrame:
    """Source rows as they are landed, each batch's together; a batch too large for one task is split.

    Rows move between tasks as they came, which takes far less room than their encoded texts.
    """
    rows = df.select(*_landed_columns(df, root, table))
    large = rows.groupBy("batch_ts").agg(F.ceil(F.count("*") / PIECE_ROWS).alias("_pieces"), F.count("*").alias("n")) \
        .where(F.col("n") > TASK_ROWS).select("batch_ts", "_pieces").collect()  # batches that one task could not sort in memory
    if not large:
        return _encoded(rows.hint("rebalance", "batch_ts"))
    # the piece follows from the row, so that a task that runs again deals its rows out as before;
    # neighbouring ids stay together, as they compress better
    pieces = F.broadcast(df.sparkSession.createDataFrame(large, "batch_ts timestamp_ntz, _pieces bigint"))
    piece = F.pmod(F.xxhash64(F.shiftright(SOURCE_KEYS[table], 10)), "_pieces")
    dealt = rows.join(pieces, "batch_ts", "left").select(*rows.columns, piece.alias("_piece")).hint("rebalance", "batch_ts", "_piece")
    return _encoded(dealt.drop("_piece"))


def _encoded(rows: DataFrame) -> DataFrame:
    """Encoded rows with their partition columns."""
    return encode_for_json(rows).select("*", *partition_columns(F.col("batch_ts").cast("timestamp_ntz")))


def land_days(df: DataFrame, root: str, table: str, batches: DataFrame) -> None:
    """Land whole days of batches (batch_ts) at once, in few files; batches without rows are landed as empty."""
    rows = by_day(df.select(*_landed_columns(df, root, table)), F.date_format("batch_ts", "yyyyMMdd"))
    write_days(_encoded(rows), root, table, batches.select(batch_id_of(F.col("batch_ts")).alias("batch_id")))


def merge_days(spark: SparkSession, root: str, table: str) -> None:
    """Merge the small files of every day of a table that was not merged or has gained batches since.

    Rows stay as they are.  A batch can still be read, and landed again, alone.
    """
    merged = merged_days(spark, root, table)
    days = [day for day in _day_folders(spark, root, table) if day not in merged or merged[day].again]
    if days:
        landed = read_raw(spark, root, table, days)
        # the other partition columns follow from the batch, so they need not move with the rows
        rows = by_day(landed.drop(*PARTITIONS[:3]), F.substring("batch_id", 1, 8))
        day = F.to_date("day", "yyyyMMdd")
        rows = rows.select("*", *partition_columns(day)[:3]).select(*landed.columns, "day")
        write_days(rows, root, table, landed.select("batch_id"))


def landed_batches(spark: SparkSession, root: str, table: str, days: list[str]) -> DataFrame:
    """`batch_id` of every batch of some `days` that was landed, with rows or without."""
    merged, own = merged_days(spark, root, table), _day_folders(spark, root, table)
    found = {b for day in days if day in merged for b in merged[day].batch_ids}
    found |= {name.removeprefix("batch_id=") for day in days if day in own for name in child_names(spark, own[day])}
    return spark.createDataFrame([(b,) for b in sorted(found)], "batch_id string")


def _day_folders(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """The folder of each day with batches of their own, by yyyyMMdd."""
    found = {}
    for path in matching(spark, f"{root}/{table}/batch_year=*/batch_month=*/batch_day=*"):
        year, month, day = (part.split("=")[1] for part in path.split("/")[-3:])
        found[f"{year}{month[:2]}{day}"] = path
    return found


def land_empty_batches(batches: DataFrame, root: str, table: str) -> int:
    """Leave an empty file for every batch_ts in `batches` without a landed file yet."""
    folders = batches.select(partition_folder_col(root, F.lit(table), F.col("batch_ts")).alias("folder"))
    return write_empty_partitions(folders, "json")


def read_raw(spark: SparkSession, root: str, table: str, days: list[str] | None = None) -> DataFrame:
    """Every landed batch of a table, or those of some `days` (yyyyMMdd), encoded.

    Filter on the partition columns to prune.  Merged days are read from their merged files.
    """
    size_listing_to_cluster(spark)
    merged = merged_days(spark, root, table)
    if not merged and days is None:
        return spark.read.schema(_stored_schema(spark, root, table)).option("mode", "FAILFAST").json(f"{root}/{table}")
    wanted = lambda day: days is None or day in days
    own = []
    for day, folder in _day_folders(spark, root, table).items():
        if wanted(day):
            own += [f"{folder}/batch_id={b}" for b in sorted(merged[day].again)] if day in merged else [folder]
    parts = [read_raw_folders(spark, root, table, own)] if own else []
    if folders := [m.folder for day, m in merged.items() if wanted(day)]:
        again = [b for m in merged.values() for b in m.again]
        rows = spark.read.schema(_stored_schema(spark, root, table)).option("mode", "FAILFAST").json(folders)
        parts.append(rows.where(~F.col("batch_id").isin(again)) if again else rows)
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], _stored_schema(spark, root, table))


def read_raw_folders(spark: SparkSession, root: str, table: str, folders: list[str],
                     multi_line: bool = False) -> DataFrame:
    """The landed files of the listed batch folders of one table.

    With multi_line, each file is one JSON document: an (indented) array of
    records, or a single bare object counting as one record.  Such files
    cannot be split, so line-per-record files are the default.
    """
    size_listing_to_cluster(spark)
    return spark.read.schema(_stored_schema(spark, root, table)).option("mode", "FAILFAST") \
        .option("multiLine", str(multi_line).lower()) \
        .option("basePath", f"{root}/{table}").json(folders)


def read_batches(spark: SparkSession, root: str, table: str, stamps: list[dt.datetime]) -> DataFrame:
    """The landed rows of some batches of a table, from their folders alone; batches without a folder have none.

    A day whose landed batches are all wanted is read as one folder.
    """
    merged = merged_days(spark, root, table)
    if wanted := {f"{ts:%Y%m%d}" for ts in stamps} & set(merged):
        here = [python_batch_id(ts) for ts in stamps if f"{ts:%Y%m%d}" in wanted]
        rows = read_raw(spark, root, table, sorted(wanted)).where(F.col("batch_id").isin(here))
        others = [ts for ts in stamps if f"{ts:%Y%m%d}" not in wanted]
        return rows.unionByName(read_batches(spark, root, table, others)) if others else rows
    days: dict[str, set[str]] = {}
    for ts in stamps:
        day, _, name = partition_folder(root, table, ts).rpartition("/")
        days.setdefault(day, set()).add(name)
    folders = []
    for day, wanted in sorted(days.items()):
        landed = set(child_names(spark, day))
        folders += [day] if landed and landed <= wanted else sorted(f"{day}/{name}" for name in landed & wanted)
    if not folders:
        return spark.createDataFrame([], _stored_schema(spark, root, table))
    return read_raw_folders(spark, root, table, folders)


def decode(df: DataFrame, table: str) -> DataFrame:
    """Landed rows back in source types (stamps parsed, money as decimal)."""
    cols = []
    for f in SOURCE_TABLES[table].fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            c = F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols, *added_columns(df.columns, table))
