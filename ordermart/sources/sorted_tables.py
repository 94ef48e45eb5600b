"""Tables stored in order of an id, so that a lookup by id reads little.

Rows are split into ranges of ids, one file each, and sorted inside their file.  All
rows of an id lie in one file.  Parquet keeps the smallest and largest id of every file
part (row group); a filter on the id reaches the scan, which skips all other parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a row group.  A lookup reads at least one, so they are smaller than the default.
ROW_GROUP_BYTES = 16 << 20


def write_sorted(rows: DataFrame, path: str, key: str, files: int | None = None) -> None:
    """Store `rows` at `path` in ascending order of `key`, null keys first.

    Without `files`, their number follows the size of the data.
    """
    ranged = rows.repartitionByRange(files, key) if files else rows.repartitionByRange(key)
    ranged.sortWithinPartitions(key).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


def rows_per_id(stored: DataFrame, key: str) -> DataFrame:
    """`row_id, row_count, files`: the rows of each id, and how many data files hold them."""
    per_file = stored.groupBy(F.col(key).alias("row_id"), F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n"))
    return per_file.groupBy("row_id").agg(F.sum("n").alias("row_count"), F.count("*").alias("files"))
