"""Current-state tables kept up to date by merging batches of changes.

A current-state table holds one row per key: the latest version (largest
batch_ts, then last_updated).  It is stored as a base and the changes since:

    <root>/changes/step=<k>/     the latest row of each key that step k brought
    <root>/base-<step>-<id>/     all current rows after a step
    <root>/bases/                (step, folder, written_at) of every finished base

A merge writes only its own rows.  Reading takes the latest row per key over
the base and the later changes (a grouped max that combines map-side).  After
`compact_every` steps a new base is written, so the work of a small batch
follows the batch, not the table.

Merging the same rows again changes nothing.  A base counts once its record is
written; a stop before that leaves the one before it in force.  Older bases and
the changes that a newer one holds are no longer read; they may be removed once
no reader is using them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.versions import latest_versions
from ordermart.sources.files import path_exists

#: A day of five-minute batches.
COMPACT_EVERY = 288

BASES_SCHEMA = "step int, folder string, written_at timestamp_ntz"


class CurrentTable:
    """A current-state table at `root`, keyed by `key`."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: T.StructType,
                 compact_every: int = COMPACT_EVERY):
        self.spark, self.root, self.key, self.schema = spark, root, key, schema
        self.compact_every = compact_every

    def _base(self) -> tuple[int, str | None]:
        """The last step that the newest base holds, and its folder."""
        if not path_exists(self.spark, f"{self.root}/bases"):
            return -1, None
        newest = self.spark.read.schema(BASES_SCHEMA).parquet(f"{self.root}/bases") \
            .agg(F.max_by(F.struct("step", "folder"), F.struct("step", "written_at"))).first()[0]
        return newest.step, newest.folder

    def _current(self, base: str | None, redone: int | None = None, after: int = -1) -> DataFrame:
        """The latest rows over a base and the changes of steps `after` it, and of a step `redone`."""
        rows = self.spark.createDataFrame([], self.schema) if base is None else \
            self.spark.read.schema(self.schema).parquet(f"{self.root}/{base}")
        if path_exists(self.spark, f"{self.root}/changes"):
            stepped = T.StructType([*self.schema.fields, T.StructField("step", T.IntegerType())])
            wanted = (F.col("step") > after) if redone is None else (F.col("step") > after) | (F.col("step") == redone)
            changes = self.spark.read.schema(stepped).parquet(f"{self.root}/changes").where(wanted)
            rows = rows.unionByName(changes.drop("step"))
        return latest_versions(rows, [self.key])

    def read(self) -> DataFrame:
        """The current rows (one per key)."""
        step, base = self._base()
        return self._current(base, after=step)

    def merge(self, rows: DataFrame, step: int) -> None:
        """Merge new rows as step `step`; running a step again gives the same table."""
        latest_versions(rows.select(*self.schema.fieldNames()), [self.key]) \
            .write.mode("overwrite").parquet(f"{self.root}/changes/step={step}")
        held, base = self._base()
        if step <= held or step - held >= self.compact_every:
            folder = f"base-{max(step, held)}-{uuid.uuid4().hex}"
            self._current(base, redone=step, after=held).write.parquet(f"{self.root}/{folder}")
            self.spark.createDataFrame([(max(step, held), folder, dt.datetime.now())], BASES_SCHEMA) \
                .coalesce(1).write.mode("append").parquet(f"{self.root}/bases")


def changed_keys(landed: DataFrame, key: str) -> DataFrame:
    """Keys with more than one distinct landed version (all columns but batch_ts)."""
    version_cols = [c for c in landed.columns if c != "batch_ts"]
    return landed.select(*version_cols).distinct().groupBy(key).count().where(F.col("count") > 1)
