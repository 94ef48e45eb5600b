"""Carrying a table's other columns through an operator, whatever their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(table: DataFrame, *own: str) -> DataFrame:
    """The columns an operator works on, and all others inside `rest`, so that no names can clash."""
    others = [table[f"`{c}`"] for c in table.columns if c not in own]
    return table.select(*own, (F.struct(*others) if others else F.lit(None)).alias("rest"))


def unpacked(result: DataFrame, table: DataFrame, *own: str) -> DataFrame:
    """The columns of `table` again: `own` as they are now, the others from `rest`."""
    return result.select(*((F.col(c) if c in own else F.col("rest")[c]).alias(c) for c in table.columns))
