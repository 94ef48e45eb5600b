"""Erasing the names and e-mail addresses of staff from everything stored.

The ids of erased staff are kept in a list.  Whatever brings staff rows in again, a
repeated extraction or a replayed batch, leaves their personal columns empty.  Stored
copies are written again in place: landed files, merged ones included, the versions that
lookups use, and the staged and loaded dimension, replaced loads included.  Each place is
first written as a copy without the values, and the copy is noted, so that a stop in
between loses no row: the next erasure first puts back what was left unfinished.

A JDBC warehouse and copies made outside the zones are not reached.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.sources.files import child_names
from ordermart.sources.growing import GrowingTable

PERSONAL = ("first_name", "last_name", "email_address")

_IDS = T.StructType([T.StructField("staff_id", T.LongType())])
_COPIES = T.StructType([T.StructField(n, T.StringType()) for n in ("folder", "copy", "format", "state")])


def erased_staff(spark: SparkSession, control: str) -> DataFrame:
    """The ids of all staff erased so far."""
    return GrowingTable(spark, f"{control}/erased_staff", _IDS).read().distinct()


def without_erased(staff: DataFrame, control: str) -> DataFrame:
    """Staff rows with the personal columns of erased staff empty."""
    if not child_names(staff.sparkSession, f"{control}/erased_staff"):
        return staff
    ids = erased_staff(staff.sparkSession, control).select("staff_id", F.lit(True).alias("_erased"))
    return staff.join(ids, "staff_id", "left").select(*(
        F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in staff.columns))


def _holds_values(ids: list[int]):
    return F.col("staff_id").isin(ids) & F.coalesce(*(F.col(c) for c in PERSONAL)).isNotNull()


def _folders(zones) -> list[tuple[str, str]]:
    """Patterns of the places that hold staff rows, and their format."""
    return [(f"{zones.raw}/staff", "json"), (f"{zones.raw}/_merged/staff", "json"), (f"{zones.state}/versions/staff", "parquet"),
            (f"{zones.staged}/dim_staff", "parquet"), (f"{zones.warehouse}/dim_staff", "parquet")]


def _stored(spark: SparkSession, path: str, fmt: str) -> DataFrame | None:
    """All rows below a folder, however its files are arranged, with their own folder in `_folder`."""
    from ordermart.schemas import DIM_STAFF, STAFF, with_batch_ts
    from ordermart.sources.raw_zone import PARTITIONS, raw_schema
    if not child_names(spark, path):
        return None
    reader = spark.read.option("recursiveFileLookup", "true")
    if fmt == "json":
        # merged files carry the batch columns themselves; a batch's own files leave them to the folder's name
        own = [f for f in raw_schema("staff").fields if "_merged" in path or f.name not in PARTITIONS]
        rows = reader.schema(T.StructType(own)).option("mode", "FAILFAST").json(path)
    else:
        fields = with_batch_ts(DIM_STAFF).fields if "dim_staff" in path else [*STAFF.fields, T.StructField("load_id", T.StringType())]
        rows = reader.schema(T.StructType(fields)).parquet(path)
    return rows.withColumn("_folder", F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", ""))


def _copies(spark: SparkSession, zones) -> GrowingTable:
    return GrowingTable(spark, f"{zones.control}/erasure_copies", _COPIES)


def _put_back(spark: SparkSession, zones, folder: str, copy: str, fmt: str) -> None:
    """Write a clean copy in place of a folder's files."""
    writer = spark.read.parquet(copy).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if fmt == "json":
        writer.option("ignoreNullFields", "false").option("compression", "none").json(folder)
    else:
        writer.parquet(folder)
    _copies(spark, zones).append(spark.createDataFrame([(folder, copy, fmt, "done")], _COPIES).coalesce(1))


def _finish(spark: SparkSession, zones) -> None:
    """Put back every copy whose folder an earlier erasure may have left without its rows."""
    noted = _copies(spark, zones).read()
    for r in noted.join(noted.where("state = 'done'"), "copy", "left_anti").collect():  # at most one
        _put_back(spark, zones, r.folder, r.copy, r.format)


def _rewrite(spark: SparkSession, zones, path: str, fmt: str, ids: list[int], scratch: str) -> None:
    rows = _stored(spark, path, fmt)
    if rows is None:
        return
    # one row for each folder that holds rows of the given staff
    for r in rows.where(_holds_values(ids)).select("_folder").distinct().collect():
        here, copy = _stored(spark, r["_folder"], fmt).drop("_folder"), f"{scratch}/{uuid.uuid4().hex}"
        clean = here.select(*(F.when(~F.coalesce(F.col("staff_id").isin(ids), F.lit(False)), F.col(c)).alias(c) if c in PERSONAL
                              else F.col(c) for c in here.columns))
        clean.write.parquet(copy)
        _copies(spark, zones).append(spark.createDataFrame([(r["_folder"], copy, fmt, "ready")], _COPIES).coalesce(1))
        _put_back(spark, zones, r["_folder"], copy, fmt)


def copies_left(spark: SparkSession, zones, ids: Iterable[int]) -> int:
    """How many stored rows still hold a personal value of the given staff."""
    found = [rows.where(_holds_values(list(ids))).select("staff_id") for rows in
             (_stored(spark, path, fmt) for path, fmt in _folders(zones)) if rows is not None]
    return reduce(DataFrame.unionByName, found).count() if found else 0


def erase_staff(spark: SparkSession, zones, staff_ids: Iterable[int]) -> None:
    """Empty the personal columns of the given staff wherever `zones` store them, now and in all later runs."""
    from ordermart.session import run_folder
    ids = sorted(set(staff_ids))
    GrowingTable(spark, f"{zones.control}/erased_staff", _IDS).append(spark.createDataFrame([(i,) for i in ids], _IDS).coalesce(1))
    _finish(spark, zones)
    scratch = run_folder(spark, "erasure")
    for path, fmt in _folders(zones):
        _rewrite(spark, zones, path, fmt, ids, scratch)
    if left := copies_left(spark, zones, ids):
        raise RuntimeError(f"{left} stored rows still hold erased values")


ERASED_STAFF_SQL = """
SELECT * REPLACE (CASE WHEN staff_id NOT IN (2, 5) THEN first_name END AS first_name,
                  CASE WHEN staff_id NOT IN (2, 5) THEN last_name END AS last_name,
                  CASE WHEN staff_id NOT IN (2, 5) THEN email_address END AS email_address) FROM staff
"""
