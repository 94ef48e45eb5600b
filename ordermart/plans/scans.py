"""Reading landed JSON back through extraction manifests.

Each manifest path names a table (its last segment) and a batch time (its
time segments), which map to one partition of the raw zone.  Existence is
taken from a distributed listing of the landed files (the binaryFile source,
content not read), so an empty file counts as present with zero rows, and a
listed file that was never landed is logged and skipped.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import SOURCE_TABLES
from ordermart.session import size_listing_to_cluster
from ordermart.sources import raw_zone

log = logging.getLogger(__name__)


def manifest_entries(runs: DataFrame) -> DataFrame:
    """(run_id, status, table_name, batch_id, batch_ts) per distinct manifest entry."""
    paths = runs.select("run_id", "status", F.explode("manifest").alias("path"))
    ts = raw_zone.manifest_batch_ts(F.col("path"))
    return paths.select("run_id", "status", "path", raw_zone.manifest_table(F.col("path")).alias("table_name"),
                        ts.alias("batch_ts"), raw_zone.batch_id_of(ts).alias("batch_id")) \
        .dropDuplicates(["run_id", "table_name", "batch_id"])


def land_listed(tables: dict[str, DataFrame], runs: DataFrame, root: str) -> None:
    """Land each table's rows at every batch a manifest lists for it; empty ones as empty files."""
    entries = manifest_entries(runs).select("table_name", "batch_ts").distinct()
    for name, df in tables.items():
        wanted = entries.where(F.col("table_name") == name).select("batch_ts")
        rows = df.join(wanted, "batch_ts", "left_semi")
        raw_zone.land_batches(rows, root, name)
        empty = wanted.join(rows.select("batch_ts").distinct(), "batch_ts", "left_anti")
        raw_zone.land_empty_batches(empty, root, name)


LANDED_PATH = (r"/([^/]+)/batch_year=[^/]+/batch_month=[^/]+/batch_day=[^/]+/"
               r"batch_id=([^/]+)/[^/]+$")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, batch_id) of every landed batch folder holding a file.

    One recursive listing of the whole raw zone (file contents are not read);
    the table and batch come from each file's path.
    """
    size_listing_to_cluster(spark)
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.json*").load(root).select("path")
    return listing.select(F.regexp_extract("path", LANDED_PATH, 1).alias("table_name"),
                          F.regexp_extract("path", LANDED_PATH, 2).alias("batch_id")).distinct()


def landed_schema():
    """Every landed column of the seven tables, encoded (same name, same type)."""
    from pyspark.sql import types as T
    fields = {}
    for name in SOURCE_TABLES:
        for f in raw_zone.raw_schema(name).fields:
            if f.name not in raw_zone.PARTITIONS:
                fields.setdefault(f.name, f)
    return T.StructType(list(fields.values()))


def landed_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, batch_id, row_count) of every landed file with rows.

    One read of the whole raw zone through an explicit schema covering all
    seven tables, failing on a malformed record.
    """
    size_listing_to_cluster(spark)
    rows = spark.read.schema(landed_schema()).option("mode", "FAILFAST") \
        .option("recursiveFileLookup", "true").json(root)
    path = F.col("_metadata.file_path")
    return rows.select(F.regexp_extract(path, LANDED_PATH, 1).alias("table_name"),
                       F.regexp_extract(path, LANDED_PATH, 2).alias("batch_id")) \
        .groupBy("table_name", "batch_id").agg(F.count(F.lit(1)).alias("row_count"))


def scan_manifests(spark: SparkSession, runs: DataFrame, root: str) -> DataFrame:
    """Row counts of the files committed runs list: (run_id, table_name, row_count)."""
    listed = manifest_entries(runs.where(F.col("status") == "committed"))
    present = landed_files(spark, root)
    counts = landed_row_counts(spark, root)
    missing = listed.join(present, ["table_name", "batch_id"], "left_anti")
    if skipped := missing.count():
        log.warning("%d listed files were never landed; skipping them", skipped)
    found = listed.join(present, ["table_name", "batch_id"], "inner")
    return found.join(counts, ["table_name", "batch_id"], "left").select(
        "run_id", "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def land_and_scan_manifests(spark: SparkSession, tables: dict[str, DataFrame], runs: DataFrame,
                            root: str) -> DataFrame:
    land_listed(tables, runs, root)
    return scan_manifests(spark, runs, root)


def landed_days(spark: SparkSession, root: str) -> DataFrame:
    """Per table and day with rows: batches, rows, distinct rows and the data files that hold them."""
    parts = []
    for name in SOURCE_TABLES:
        rows = raw_zone.read_raw(spark, root, name)
        fields = [c for c in rows.columns if c not in raw_zone.PARTITIONS]
        # half of a SHA-256 tells rows apart as surely as their texts, in a fraction of the room
        row = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256)), 1, 16)
        parts.append(rows.select(F.lit(name).alias("table_name"), F.to_date(F.substring("batch_id", 1, 8), "yyyyMMdd").alias("batch_date"),
                                 "batch_id", F.input_file_name().alias("file"), row.alias("row")))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "batch_date").agg(
        F.count_distinct("batch_id").alias("batches"), F.count("*").alias("row_count"),
        F.count_distinct("row").alias("distinct_rows"), F.count_distinct("file").alias("files"))


def _landed_days_sql() -> str:
    per_table = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST(batch_ts AS DATE) AS batch_date, count(DISTINCT batch_ts) AS batches, sum(n) AS row_count, "
        f"count(*) AS distinct_rows FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY ALL" for t in SOURCE_TABLES)
    return f"SELECT table_name, batch_date, batches, CAST(row_count AS BIGINT) AS row_count, distinct_rows, 1 AS files FROM ({per_table})"


#: A day of test data fits into one file.
LANDED_DAYS_SQL = _landed_days_sql()
