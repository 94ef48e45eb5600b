"""Builders for the reference SQL kept beside each plan (DuckDB dialect).

The SQL states what a plan returns in the plainest form, and the tests run it
over the same tables to compare.  "Latest version" is spelled as a row_number
ordered the same way the plans order their grouped max: batch_ts, then
last_updated, then the remaining columns, nulls lowest.
"""

from __future__ import annotations

from ordermart.schemas import SOURCE_TABLES


def latest_cte(name: str, table: str, key: str, source: str | None = None, ties: tuple[str, ...] = ()) -> str:
    """`name AS (...)`: one row per key of `table` (or of the relation `source`).

    Rows that tie are told apart by `ties`, the columns that a plan keeps, or else by all columns.
    """
    cols = [f.name for f in SOURCE_TABLES[table].fields]
    order = ["batch_ts", "last_updated"] + [c for c in ties or cols if c not in (key, "batch_ts", "last_updated")]
    order_sql = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    col_sql = ", ".join(cols)
    return (f"{name} AS (SELECT {col_sql} FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order_sql}) AS _rn FROM {source or table}) "
            f"WHERE _rn = 1)")


ERROR_LINE_SQL = ("(contains(message, 'ERROR') OR contains(message, 'Failed') "
                  "OR contains(message, 'Exception'))")
VALID_DATE_SQL = ("(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                  "AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)")


def valid_date_sql(column: str) -> str:
    return VALID_DATE_SQL.format(c=column)
