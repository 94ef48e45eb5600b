"""Latest versions, effective versions and version histories of landed rows.

The raw zone keeps one row per extracted image of a source row, tagged with the
batch that landed it.  "Latest" always means the largest batch_ts, then the
largest last_updated, a null last_updated counting lowest.

All selections use a grouped max over a struct whose leading fields are the
ordering.  That aggregate combines map-side, so a key holding a large share of
the rows is reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.sequence import next_in_order


def latest_versions(df: DataFrame, keys: Sequence[str],
                    order: Sequence[str] = ("batch_ts", "last_updated")) -> DataFrame:
    """One row per key: the row that is largest by `order` (nulls lowest).

    Exact repeats collapse into one row; distinct rows that tie on `order` are
    broken by the remaining columns, so the result is deterministic.
    """
    keys = list(keys)
    order = [c for c in order if c in df.columns]
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = order + rest
    packed = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.f{i}").alias(c) for i, c in enumerate(fields)]) \
        .select(*df.columns)


def latest_of(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """`key` and `columns` of each key's latest version; nothing else is read or shuffled."""
    needed = dict.fromkeys([key, "batch_ts", "last_updated", *columns])
    return latest_versions(df.select(*needed), [key]).select(key, *columns)


def effective_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The version of each key in force from each batch that landed it.

    One row per key and batch_ts holding rows of that key: the row with the
    largest last_updated in that batch, plus `valid_until`, the key's next
    landing batch (null for the last).  The latest version as of a time T is
    the row with valid_from <= T < valid_until.
    """
    keys = list(keys)
    per_batch = latest_versions(df, keys + ["batch_ts"], order=("last_updated",))
    per_batch = per_batch.withColumn("valid_from", F.col("batch_ts"))
    return next_in_order(per_batch, keys, ["valid_from"], "valid_from", "valid_until",
                         bucket=F.to_date("valid_from"))


def version_history(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Slowly changing history: one row per distinct version of a key.

    A version is a distinct combination of every column except batch_ts (nulls
    compare equal).  valid_from is the earliest batch that landed it; versions
    of a key are ordered by valid_from, then last_updated (null lowest);
    valid_to is the next version's valid_from and is_current marks the last.
    """
    keys = list(keys)
    version_cols = [c for c in df.columns if c != "batch_ts"]
    versions = df.groupBy(*version_cols).agg(F.min("batch_ts").alias("valid_from"))
    order = ["valid_from"] + (["last_updated"] if "last_updated" in df.columns else [])
    with_next = next_in_order(versions, keys, order, "valid_from", "valid_to",
                              bucket=F.to_date("valid_from"), with_flag="_has_next")
    return with_next.withColumn("is_current", ~F.col("_has_next")).drop("_has_next")


def as_of(rows: DataFrame, versions: DataFrame, row_key: str | Column, version_key: str,
          ts: str, prefix: str = "") -> DataFrame:
    """Left-join each row to the effective version of its key in force at `ts`.

    `versions` comes from effective_versions or version_history (columns
    valid_from and valid_until / valid_to).  The join is an equi-join on the key
    with a range condition, so it is planned as a hash or sort-merge join.
    """
    until = "valid_until" if "valid_until" in versions.columns else "valid_to"
    v = versions.select(*[F.col(c).alias(prefix + c) for c in versions.columns])
    key = F.col(row_key) if isinstance(row_key, str) else row_key
    cond = (key == F.col(prefix + version_key)) \
        & (F.col(prefix + "valid_from") <= F.col(ts)) \
        & (F.col(prefix + until).isNull() | (F.col(ts) < F.col(prefix + until)))
    return rows.join(v, cond, "left")
