"""Current-state tables that rows deleted at the source leave.

An extraction sees rows that are new or have changed, never rows that are gone.  Now
and then the source gives a full list of its keys; current keys that the list lacks are
retired.  Landed rows stay as they are:

    <root>/retired/<number>-<id>/   (key, last_batch_ts) of all keys that one list lacked

Only the newest finished list counts, so a key that it holds again is current again, and
so is a key that was landed anew after it was retired.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.upsert import CurrentTable
from ordermart.sources.files import finished_folders


class RetiringTable(CurrentTable):
    """A `CurrentTable` without the rows that are gone at the source."""

    def _lists(self) -> list[str]:
        return sorted(finished_folders(self.spark, f"{self.root}/retired/*"), key=lambda path: path.rsplit("/", 1)[1])

    def retire(self, present: DataFrame) -> None:
        """Retire all keys that the source's full list of keys, `present`, lacks."""
        gone = super().read().join(present.select(self.key), self.key, "left_anti")
        gone.select(self.key, F.col("batch_ts").alias("last_batch_ts")) \
            .write.parquet(f"{self.root}/retired/{len(self._lists()):06d}-{uuid.uuid4().hex}")

    def retired(self) -> DataFrame:
        """The retired keys and the last batch that landed each."""
        schema = f"{self.key} bigint, last_batch_ts timestamp_ntz"
        lists = self._lists()
        return self.spark.read.schema(schema).parquet(lists[-1]) if lists else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        rows, gone = super().read(), self.retired().withColumnRenamed(self.key, "_key")
        return rows.join(gone, (F.col(self.key) == F.col("_key")) & (F.col("batch_ts") <= F.col("last_batch_ts")), "left_anti")
