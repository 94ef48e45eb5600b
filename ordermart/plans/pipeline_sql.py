"""Reference SQL (DuckDB) for the pipeline jobs: what each one must report.

The star transform is stated batch by batch here: a batch's staff rows are its
own staff rows plus, per department landed in it, the other staff whose
version in force at the batch names that department (likewise counterparties
and legal addresses).  The plans compute the same for all batches at once.
"""

from __future__ import annotations

from ordermart.plans.sqltext import latest_cte, valid_date_sql
from ordermart.schemas import SOURCE_TABLES

_TABLES = list(SOURCE_TABLES)


def _effective_cte(name: str, table: str, key: str) -> str:
    cols = [f.name for f in SOURCE_TABLES[table].fields]
    rest = [c for c in cols if c not in (key, "batch_ts", "last_updated")]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["last_updated"] + rest)
    return (f"{name} AS (SELECT *, lead(batch_ts) OVER (PARTITION BY {key} ORDER BY batch_ts) "
            f"AS valid_until FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}, "
            f"batch_ts ORDER BY {order}) AS _rn FROM {table}) WHERE _rn = 1))")


_BATCHES = " UNION ".join(f"SELECT batch_ts FROM {t}" for t in _TABLES)

PER_BATCH_CTES = f"""
batches AS (SELECT DISTINCT batch_ts FROM ({_BATCHES})),
{_effective_cte('se', 'staff', 'staff_id')},
{_effective_cte('ce', 'counterparty', 'counterparty_id')},
dev AS (SELECT DISTINCT department_id, batch_ts AS t FROM department),
aev AS (SELECT DISTINCT address_id, batch_ts AS t FROM address),
staff_extra AS (SELECT dev.t AS batch_ts, count(*) AS n FROM dev JOIN se
                ON se.department_id = dev.department_id AND se.batch_ts < dev.t
               AND (se.valid_until IS NULL OR dev.t < se.valid_until) GROUP BY 1),
cp_extra AS (SELECT aev.t AS batch_ts, count(*) AS n FROM aev JOIN ce
             ON ce.legal_address_id = aev.address_id AND ce.batch_ts < aev.t
            AND (ce.valid_until IS NULL OR aev.t < ce.valid_until) GROUP BY 1),
per_batch AS (
  SELECT b.batch_ts,
         (SELECT count(*) FROM sales_order s WHERE s.batch_ts = b.batch_ts) AS fact_rows,
         (SELECT count(*) FROM staff s WHERE s.batch_ts = b.batch_ts)
           + coalesce((SELECT n FROM staff_extra x WHERE x.batch_ts = b.batch_ts), 0) AS staff_rows,
         (SELECT count(*) FROM counterparty c WHERE c.batch_ts = b.batch_ts)
           + coalesce((SELECT n FROM cp_extra x WHERE x.batch_ts = b.batch_ts), 0)
           AS counterparty_rows
  FROM batches b)
"""

MULTI_BATCH_STAR_HISTORY_SQL = f"""
WITH {PER_BATCH_CTES}
SELECT batch_ts, fact_rows, staff_rows, counterparty_rows,
       sum(fact_rows) OVER (ORDER BY batch_ts) AS cumulative_fact_rows
FROM per_batch
"""

_CALENDAR_DAYS = ("(SELECT date_diff('day', DATE '2020-01-01', "
                  "CAST(CAST(min(batch_ts) AS DATE) + INTERVAL 15 YEAR AS DATE)) + 1 FROM batches)")

_WAREHOUSE_COUNTS = f"""
WITH {PER_BATCH_CTES}
SELECT * FROM (VALUES
  ('fact_sales_order', (SELECT count(*) FROM sales_order)),
  ('dim_location', (SELECT count(*) FROM address)),
  ('dim_design', (SELECT count(*) FROM design)),
  ('dim_currency', (SELECT count(*) FROM currency)),
  ('dim_staff', (SELECT sum(staff_rows) FROM per_batch)),
  ('dim_counterparty', (SELECT sum(counterparty_rows) FROM per_batch)),
  ('dim_date', {_CALENDAR_DAYS})) AS t(table_name, row_count)
"""

STAR_LOAD_SQL = f"SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM ({_WAREHOUSE_COUNTS})"
WAREHOUSE_SCAN_SQL = (f"SELECT table_name, CAST(row_count AS BIGINT) AS row_count "
                      f"FROM ({_WAREHOUSE_COUNTS}) WHERE table_name <> 'dim_date'")

_RUN1 = "(SELECT window_hi FROM extract_runs WHERE run_id = 1)"

STAR_TRANSFORM_SQL = f"""
WITH {PER_BATCH_CTES}
SELECT * FROM (VALUES
  ('fact_sales_order', (SELECT fact_rows FROM per_batch WHERE batch_ts = {_RUN1})),
  ('dim_location', (SELECT count(*) FROM address WHERE batch_ts = {_RUN1})),
  ('dim_design', (SELECT count(*) FROM design WHERE batch_ts = {_RUN1})),
  ('dim_currency', (SELECT count(*) FROM currency WHERE batch_ts = {_RUN1})),
  ('dim_staff', (SELECT staff_rows FROM per_batch WHERE batch_ts = {_RUN1})),
  ('dim_counterparty', (SELECT counterparty_rows FROM per_batch WHERE batch_ts = {_RUN1})),
  ('dim_date', (SELECT date_diff('day', DATE '2020-01-01',
                CAST(CAST({_RUN1} AS DATE) + INTERVAL 15 YEAR AS DATE)) + 1))
) AS t(table_name, row_count)
"""


def _qualifying(table: str, hi: str = "TIMESTAMP '2024-10-01 00:00:00'") -> str:
    return (f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table} "
            f"WHERE (created_at IS NOT NULL OR last_updated IS NOT NULL) "
            f"AND (created_at IS NULL OR created_at <= {hi}) "
            f"AND (last_updated IS NULL OR last_updated <= {hi})")


INCREMENTAL_EXTRACT_SQL = "\nUNION ALL\n".join(_qualifying(t) for t in _TABLES)


def _full_load(table: str) -> str:
    return (f"SELECT count(*) FROM {table} WHERE created_at IS NOT NULL OR last_updated IS NOT NULL")


WAREHOUSE_REBUILD_SQL = f"""
SELECT * FROM (VALUES
  ('fact_sales_order', ({_full_load('sales_order')})),
  ('dim_location', ({_full_load('address')})),
  ('dim_design', ({_full_load('design')})),
  ('dim_currency', ({_full_load('currency')})),
  ('dim_staff', ({_full_load('staff')})),
  ('dim_counterparty', ({_full_load('counterparty')})),
  ('dim_date', date_diff('day', DATE '2020-01-01', DATE '2039-10-01') + 1)
) AS t(table_name, row_count)
"""

ROWS_PER_BATCH_SQL = "SELECT batch_ts, count(*) AS row_count FROM sales_order GROUP BY 1"

BATCH_TIME_PARTITION_SQL = """
SELECT batch_ts, strftime(batch_ts, '%Y') AS batch_year, strftime(batch_ts, '%m-%B') AS batch_month,
       strftime(batch_ts, '%d') AS batch_day, strftime(batch_ts, '%Y%m%dT%H%M%S%f') AS batch_id,
       'data/by time/' || strftime(batch_ts, '%Y/%m-%B/%d/%H:%M:%S.%f') || '/sales_order' AS path,
       count(*) AS row_count
FROM sales_order GROUP BY 1
"""

_FACT_COLUMNS = """sales_order_id, strftime(created_at, '%Y-%m-%d') AS created_date,
       strftime(created_at, '%H:%M:%S.%f') AS created_time,
       strftime(last_updated, '%Y-%m-%d') AS last_updated_date,
       strftime(last_updated, '%H:%M:%S.%f') AS last_updated_time,
       staff_id AS sales_staff_id, counterparty_id, units_sold, unit_price, currency_id,
       design_id, agreed_payment_date, agreed_delivery_date, agreed_delivery_location_id"""

PARQUET_STAGE_SINK_SQL = f"SELECT {_FACT_COLUMNS}, batch_ts FROM sales_order"

RESTORE_TEMPORAL_TYPES_SQL = f"""
SELECT sales_order_id, CAST(created_at AS DATE) AS created_date,
       strftime(created_at, '%H:%M:%S.%f') AS created_time,
       CAST(last_updated AS DATE) AS last_updated_date,
       strftime(last_updated, '%H:%M:%S.%f') AS last_updated_time,
       staff_id AS sales_staff_id, counterparty_id, units_sold, unit_price, currency_id, design_id,
       CASE WHEN agreed_payment_date <> '' THEN CAST(agreed_payment_date AS DATE) END
           AS agreed_payment_date,
       CASE WHEN agreed_delivery_date <> '' THEN CAST(agreed_delivery_date AS DATE) END
           AS agreed_delivery_date,
       agreed_delivery_location_id
FROM sales_order
WHERE (agreed_payment_date IS NULL OR agreed_payment_date = ''
       OR {valid_date_sql('agreed_payment_date')})
  AND (agreed_delivery_date IS NULL OR agreed_delivery_date = ''
       OR {valid_date_sql('agreed_delivery_date')})
"""

RESUME_PENDING_EXTRACT_SQL = """
SELECT r.run_id, r.window_lo, r.window_hi, r.status,
       (SELECT count(*) FROM sales_order s
        WHERE greatest(s.created_at, s.last_updated) <= r.window_hi
          AND (r.window_lo IS NULL OR greatest(s.created_at, s.last_updated) > r.window_lo))
       AS sales_orders
FROM extract_runs r WHERE r.status <> 'committed'
"""

_LANDED_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, batch_ts, count(*) AS n FROM {t} GROUP BY 2" for t in _TABLES)

JSON_BATCH_SCAN_SQL = f"""
WITH e AS (SELECT DISTINCT run_id, window_hi, split_part(p, '/', -1) AS table_name
           FROM extract_runs, unnest(manifest) AS u(p) WHERE status = 'committed'),
c AS ({_LANDED_COUNTS})
SELECT e.run_id, e.table_name, coalesce(c.n, 0) AS row_count
FROM e LEFT JOIN c ON c.table_name = e.table_name AND c.batch_ts = e.window_hi
"""

FACT_CURRENT_UPSERT_SQL = f"""
WITH {latest_cte('cur', 'sales_order', 'sales_order_id')}
SELECT {_FACT_COLUMNS} FROM cur
"""

LATEST_STAFF_SQL = f"WITH {latest_cte('cur', 'staff', 'staff_id')} SELECT * FROM cur"

_DIM_KEYS = {"staff": "staff_id", "department": "department_id", "counterparty": "counterparty_id",
             "address": "address_id", "design": "design_id", "currency": "currency_id"}

DIM_CURRENT_UPSERT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(DISTINCT {k}) FROM {t}) AS current_rows,
       (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * EXCLUDE (batch_ts) FROM {t})
                              GROUP BY 1 HAVING count(*) > 1)) AS changed_keys"""
    for t, k in _DIM_KEYS.items())

DIM_DATE_SQL = f"""
WITH first AS (SELECT CAST(min(batch_ts) AS DATE) AS d FROM ({_BATCHES})),
days AS (SELECT CAST(g AS DATE) AS date_id FROM first,
         generate_series(DATE '2020-01-01', CAST(first.d + INTERVAL 15 YEAR AS DATE), INTERVAL 1 DAY) t(g))
SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
       CAST(day(date_id) AS INTEGER) AS day, CAST(isodow(date_id) AS INTEGER) AS day_of_week,
       dayname(date_id) AS day_name, monthname(date_id) AS month_name,
       CAST(quarter(date_id) AS INTEGER) AS quarter
FROM days
"""
