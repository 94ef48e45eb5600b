"""Even ranges of ids, so that parallel reads of a source table take equally long.

A database read is usually split into ranges of equal width.  Ids have gaps and some
have many rows, so the tasks then get very different shares.  Here the borders are
quantiles of the ids themselves; they come from any copy of the key column, such as the
landed rows.
"""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 8

#: Borders are off by at most one row in this many, far below a tenth of a range.
ACCURACY = 10_000


@dataclasses.dataclass(frozen=True)
class Split:
    """The ids from `lower` on and below `upper`; None is an open end.  Null ids belong to the first split."""

    number: int
    key: str
    lower: int | None
    upper: int | None

    @property
    def predicate(self) -> str:
        """The range as a condition in SQL, for databases and files alike."""
        parts = [f"{self.key} >= {self.lower}"] * (self.lower is not None) + [f"{self.key} < {self.upper}"] * (self.upper is not None)
        if self.lower is None:
            return f"({parts[0]} OR {self.key} IS NULL)" if parts else "1 = 1"
        return " AND ".join(parts)


def even_splits(rows: DataFrame, key: str, parts: int = PARTS) -> list[Split]:
    """At most `parts` ranges of `key` that cover all ids, none empty; no range for a table without rows.

    A range holds no more than its even share of the rows, up to the accuracy, and the
    rows of one id.
    """
    shares = [i / parts for i in range(1, parts)] or [0.5]
    lowest, borders, count = rows.agg(F.min(key), F.percentile_approx(key, shares, ACCURACY * parts), F.count("*")).first()
    inner = sorted({b for b in borders or [] if b > lowest}) if parts > 1 else []
    ends = [None, *inner, None]
    return [Split(i + 1, key, ends[i], ends[i + 1]) for i in range(len(ends) - 1)] if count else []


def read_split(rows: DataFrame, splits: list[Split]) -> DataFrame:
    """All `rows`, read range by range, each with its `split_no`."""
    parts = [rows.where(s.predicate).withColumn("split_no", F.lit(s.number)) for s in splits]
    return reduce(DataFrame.unionByName, parts) if parts else rows.limit(0).withColumn("split_no", F.lit(0))


def rows_per_split(rows: DataFrame, splits: list[Split]) -> DataFrame:
    """`split_no, lower_id, upper_id, row_count` of every range."""
    bounds = rows.sparkSession.createDataFrame([(s.number, s.lower, s.upper) for s in splits], "split_no int, lower_id long, upper_id long")
    counts = read_split(rows, splits).groupBy("split_no").agg(F.count("*").alias("row_count"))
    return bounds.join(counts, "split_no")
