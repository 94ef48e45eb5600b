"""Small file-system helpers used by the zones.

Spark's partitioned writer creates no folder for a partition without rows, but
an empty change set must still leave a readable, empty file behind.  Those
empty files are written by Spark tasks with Arrow's file systems (local, HDFS
or object stores alike), one task per slice of the list of empty partitions,
so neither the rows nor the list pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EMPTY_FILE = "part-00000-empty"


def _arrow_schema(schema: T.StructType):
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_type
    return pa.schema([pa.field(f.name, to_arrow_type(f.dataType), True) for f in schema.fields])


def write_empty_partitions(folders: DataFrame, fmt: str, schema: T.StructType | None = None) -> int:
    """Create an empty data file in every folder named by the `folder` column.

    `fmt` is "json" (a file holding one blank line, which readers skip; a
    zero-byte file would be left out of file listings) or "parquet" (a file
    holding only the schema).  Returns how many files were written.
    """
    schema_json = schema.json() if schema is not None else None

    def create(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import json
        import re

        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq
        arrow_schema = _arrow_schema(T.StructType.fromJson(json.loads(schema_json))) \
            if schema_json else None
        written = 0
        for pdf in batches:
            for folder in pdf["folder"]:
                if folder.startswith("file:"):
                    from urllib.parse import urlparse
                    fs, path = pafs.LocalFileSystem(), urlparse(folder).path
                elif "://" in folder:  # Hadoop's names for S3 are not Arrow's
                    fs, path = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
                else:
                    fs, path = pafs.LocalFileSystem(), folder
                fs.create_dir(path, recursive=True)
                if fmt == "parquet":
                    with fs.open_output_stream(f"{path}/{EMPTY_FILE}.parquet") as out:
                        pq.write_table(pa.table({f.name: pa.array([], f.type) for f in arrow_schema},
                                                schema=arrow_schema), out)
                else:
                    with fs.open_output_stream(f"{path}/{EMPTY_FILE}.json") as out:
                        out.write(b"\n")
                written += 1
        yield pd.DataFrame({"written": [written]})

    # Spread the folders over the cluster's cores; an explicit count is not
    # coalesced away by AQE, so the files are created in parallel.
    slices = max(1, folders.sparkSession.sparkContext.defaultParallelism)
    result = folders.select("folder").repartition(slices).mapInPandas(create, "written long")
    return result.groupBy().sum("written").first()[0] or 0


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern of Hadoop's file system, in one request."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(hpath) or []]


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching `pattern` that Spark has marked as completely written."""
    return [path.rsplit("/", 1)[0] for path in matching(spark, f"{pattern}/_SUCCESS")]


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """The names inside a folder; none if it does not exist."""
    return [path.rsplit("/", 1)[1] for path in matching(spark, f"{folder}/*")]
