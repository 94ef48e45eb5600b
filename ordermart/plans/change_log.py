"""An audit trail of the source tables: which field of which row changed in which batch.

A key's state in a batch is its row there with the largest last_updated.  For every
table one stored table holds the states that differ from the key's state before:

    <root>/<table>/...    (key, batch_ts, before, after), `before` null in the first state

`before` and `after` hold the audited columns as text.  The last `after` of a key is
its current state, so extending the trail needs nothing but the trail and the new
batches.  One append brings a step's changes; a stop leaves all of them or none, and
batches up to the last recorded one are left out when they are run again.

Rows without a key take no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.stamps import stamp
from ordermart.operators.versions import latest_versions
from ordermart.schemas import NTZ, SOURCE_KEYS, SOURCE_TABLES
from ordermart.sources.growing import GrowingTable


def audited_columns(table: str) -> list[str]:
    """All columns but the key, the audit stamps and the batch."""
    return [c for c in SOURCE_TABLES[table].fieldNames() if c not in (SOURCE_KEYS[table], "created_at", "last_updated", "batch_ts")]


def _stored(spark: SparkSession, root: str, table: str) -> GrowingTable:
    texts = T.StructType([T.StructField(c, T.StringType()) for c in audited_columns(table)])
    return GrowingTable(spark, f"{root}/{table}", T.StructType([
        T.StructField("row_id", T.LongType()), T.StructField("batch_ts", NTZ),
        T.StructField("before", texts), T.StructField("after", texts)]))


def extend(spark: SparkSession, root: str, table: str, landed: DataFrame) -> None:
    """Record the changes that the batches in `landed` brought, if they are later than all recorded ones."""
    trail, key = _stored(spark, root, table), SOURCE_KEYS[table]
    recorded = trail.read()
    last = recorded.agg(F.max("batch_ts")).first()[0]
    new = landed.where(F.col(key).isNotNull())
    if last is not None:
        new = new.where(F.col("batch_ts") > stamp(last))
    known = None
    if last is not None:
        again = recorded.join(new.select(F.col(key).alias("row_id")).distinct(), "row_id", "left_semi")
        known = again.groupBy("row_id").agg(F.max_by("after", "batch_ts").alias("known"))
    trail.append(changed_states(table, new, known))


def changed_states(table: str, new: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The states in `new` that differ from the key's state before; `known` has states before all of `new` (row_id, known).

    Rows are dealt out by key once, as they came; the choice of each batch's state, the
    join with the known ones and the comparison all happen where the key's rows then lie.
    """
    key = SOURCE_KEYS[table]
    texts = F.struct(*(F.col(c).cast("string").alias(c) for c in audited_columns(table)))
    states = latest_versions(new.repartition(key), [key, "batch_ts"], order=("last_updated",)) \
        .select(F.col(key).alias("row_id"), "batch_ts", texts.alias("after"))
    # a key has one state per batch, so its group is no larger than the step's number of batches
    before = F.lag("after").over(Window.partitionBy("row_id").orderBy("batch_ts"))
    if known is not None:
        states, before = states.join(known, "row_id", "left"), F.coalesce(before, "known")
    return states.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("after")))


def changes(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One row per key, batch and column whose value differs from the one before."""
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"before.{c}").alias("old_value"),
                               F.col(f"after.{c}").alias("new_value")) for c in audited_columns(table)))
    differing = F.filter(pairs, lambda p: ~p.old_value.eqNullSafe(p.new_value))
    return _stored(spark, root, table).read().where(F.col("before").isNotNull()) \
        .select(F.lit(table).alias("table_name"), "row_id", "batch_ts", F.inline(differing))


def all_changes(spark: SparkSession, root: str) -> DataFrame:
    """The changes of all source tables."""
    return reduce(DataFrame.unionByName, (changes(spark, root, table) for table in SOURCE_TABLES))


def _changes_sql(table: str) -> str:
    key, columns = SOURCE_KEYS[table], audited_columns(table)
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in ("last_updated", *SOURCE_TABLES[table].fieldNames()) if c not in (key, "batch_ts"))
    earlier = ", ".join(f"lag({c}) OVER w AS old_{c}" for c in columns)
    states = f"""(SELECT *, {earlier}, row_number() OVER w AS nth
      FROM (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key}, batch_ts ORDER BY {ties}) = 1)
      WINDOW w AS (PARTITION BY {key} ORDER BY batch_ts))"""
    return "\nUNION ALL\n".join(
        f"""SELECT '{table}' AS table_name, {key} AS row_id, batch_ts, '{c}' AS column_name,
       old_{c}::VARCHAR AS old_value, {c}::VARCHAR AS new_value
FROM {states} WHERE nth > 1 AND {c} IS DISTINCT FROM old_{c}""" for c in columns)


FIELD_CHANGES_SQL = "\nUNION ALL\n".join(_changes_sql(table) for table in SOURCE_TABLES)
