"""Timestamp and date text, applied as column expressions (no Python per row).

Stamps are written as `yyyy-MM-dd HH:mm:ss.ffffff` with exactly six fraction
digits; the fact splits them into a `yyyy-MM-dd` date text and an
`HH:mm:ss.ffffff` time text.  Date texts from the source are only trusted when
they are exactly `yyyy-MM-dd` and name a real day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_TEXT = "yyyy-MM-dd"
TIME_TEXT = "HH:mm:ss.SSSSSS"
# Exactly four, two and two digits joined by hyphens, nothing before or after.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def stamp(value: dt.datetime) -> Column:
    """A zone-less timestamp literal.

    F.lit(datetime) would read the value in the driver's own time zone and shift it
    whenever that differs from the session's; the text names the same time anywhere.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def as_stamp(col: Column, dtype: T.DataType) -> Column:
    """A zone-less timestamp from a stamp column of any type.

    Text is parsed row by row; text that is not a valid stamp becomes null
    instead of failing the job or nulling other rows.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return col
    if isinstance(dtype, (T.StringType, T.TimestampType, T.DateType)):
        return col.try_cast(T.TimestampNTZType())
    return F.lit(None).cast(T.TimestampNTZType())


def stamp_text(col: Column) -> Column:
    return F.date_format(col, STAMP_TEXT)


def date_text(col: Column) -> Column:
    return F.date_format(col, DATE_TEXT)


def time_text(col: Column) -> Column:
    return F.date_format(col, TIME_TEXT)


def date_from_text(col: Column) -> Column:
    """DATE of a valid date text; null for null, empty or malformed text.

    The pattern admits only exactly yyyy-MM-dd; the cast then rejects days
    that do not exist (2024-02-30).
    """
    return F.when(col.rlike(DATE_TEXT_PATTERN), col.try_cast("date"))


def is_valid_date_text(col: Column) -> Column:
    """True for exactly yyyy-MM-dd naming a real calendar day; false otherwise, null for null."""
    return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(
        date_from_text(col).isNotNull())


def is_bad_date_text(col: Column, parsed: Column | None = None) -> Column:
    """Non-empty text that is not a valid date (null and '' are not bad).

    `parsed` may pass date_from_text(col) when it is already computed.
    """
    parsed = date_from_text(col) if parsed is None else parsed
    return col.isNotNull() & (col != "") & parsed.isNull()


def encode_for_json(df: DataFrame, decimals_as_double: bool = True) -> DataFrame:
    """Encode a change set for JSON by column type.

    Timestamps become six-digit-fraction text, decimals become doubles (when
    asked) and every other column is passed on untouched, in the same order.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = stamp_text(c)
        elif decimals_as_double and isinstance(field.dataType, T.DecimalType):
            c = c.cast("double")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def encoded_schema(schema: T.StructType, decimals_as_double: bool = True) -> T.StructType:
    """The schema encode_for_json produces from `schema`."""
    fields = []
    for f in schema.fields:
        dtype = f.dataType
        if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            dtype = T.StringType()
        elif decimals_as_double and isinstance(dtype, T.DecimalType):
            dtype = T.DoubleType()
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def split_timestamps(df: DataFrame, columns: Iterable[tuple[str, str, str]] = (
        ("created_at", "created_date", "created_time"),
        ("last_updated", "last_updated_date", "last_updated_time"))) -> DataFrame:
    """Add a date text and a time text for each stamp; a null or bad stamp gives nulls."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df
    for stamp, date_col, time_col in columns:
        parsed = as_stamp(F.col(stamp), types[stamp])
        out = out.withColumn(date_col, date_text(parsed)).withColumn(time_col, time_text(parsed))
    return out


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds with microseconds, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)
