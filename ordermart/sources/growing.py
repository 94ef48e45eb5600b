"""Small tables that grow by one append per load, and are read from few folders.

    <root>/<generation>/base/     all rows of earlier generations
    <root>/<generation>/<number>/ the rows of one append

An append counts once Spark has marked its folder as finished, however many files it
has.  After `merge_every` appends, the next one starts a new generation, so that a
reader opens at most that many folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordermart.sources.files import finished_folders

#: A day of five-minute loads.
MERGE_EVERY = 288


class GrowingTable:
    """A table at `root`, extended by one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, merge_every: int = MERGE_EVERY):
        self.spark, self.root, self.schema, self.merge_every = spark, root, schema, merge_every

    def _folders(self) -> tuple[int, list[str]]:
        """The generation in force and its finished folders."""
        bases = [f.rsplit("/", 2)[1] for f in finished_folders(self.spark, f"{self.root}/*/base")]
        generation = max(map(int, bases), default=0)
        return generation, finished_folders(self.spark, f"{self.root}/{generation:06d}/*")

    def read(self) -> DataFrame:
        folders = self._folders()[1]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def append(self, rows: DataFrame) -> None:
        rows = rows.select(*self.schema.fieldNames())
        generation, folders = self._folders()
        if len(folders) >= self.merge_every:
            generation += 1
            self.read().write.mode("overwrite").parquet(f"{self.root}/{generation:06d}/base")
        rows.write.parquet(f"{self.root}/{generation:06d}/{uuid.uuid4().hex}")
