"""Reports over the extraction control records and extraction timing.

extract_runs holds one row per extraction: its window (window_lo, window_hi]
(a null window_lo means from the beginning), when it finished and its status
(committed, failed or pending), and the manifest of landed paths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermart.functions.stamps import seconds_between, stamp
from ordermart.operators.intervals import assign_interval
from ordermart.operators.sequence import last_start_at_or_before, next_in_order
from ordermart.plans.monitoring import is_error_line
from ordermart.plans.sqltext import ERROR_LINE_SQL
from ordermart.schemas import SOURCE_TABLES

EXTRACTION_ORDER = tuple(SOURCE_TABLES)


def manifest_tables(manifest) -> "F.Column":
    """Table names of a manifest: the last path segment of each path."""
    return F.transform(manifest, lambda p: F.substring_index(p, "/", -1))


def batch_completeness_check(extract_runs: DataFrame) -> DataFrame:
    """Runs whose manifest misses some of the seven tables (array functions, no shuffle)."""
    names = manifest_tables(F.col("manifest"))
    expected = F.array(*[F.lit(t) for t in EXTRACTION_ORDER])
    checked = extract_runs.select(
        "run_id", "status", F.size(F.array_distinct(names)).cast("int").alias("listed"),
        F.filter(expected, lambda t: ~F.array_contains(names, t)).alias("missing"))
    return checked.where(F.size("missing") > 0)


BATCH_COMPLETENESS_CHECK_SQL = f"""
WITH r AS (SELECT run_id, status,
                  list_transform(manifest, lambda p: split_part(p, '/', -1)) AS names FROM extract_runs)
SELECT run_id, status, CAST(len(list_distinct(names)) AS INTEGER) AS listed,
       list_filter({list(EXTRACTION_ORDER)}, lambda t: NOT list_contains(names, t)) AS missing
FROM r WHERE len(list_filter({list(EXTRACTION_ORDER)}, lambda t: NOT list_contains(names, t))) > 0
"""


def run_durations(extract_runs: DataFrame) -> DataFrame:
    committed = F.col("status") == "committed"
    duration = F.when(committed, seconds_between(F.col("window_hi"), F.col("finished_at")))
    return extract_runs.groupBy(F.to_date("window_hi").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(committed).alias("committed"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.avg(duration).alias("avg_duration_s"), F.max(duration).alias("max_duration_s"))


RUN_DURATIONS_SQL = """
SELECT CAST(window_hi AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE status = 'committed') AS committed,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       avg(epoch_us(finished_at) - epoch_us(window_hi)) FILTER (WHERE status = 'committed') / 1e6
           AS avg_duration_s,
       max(epoch_us(finished_at) - epoch_us(window_hi)) FILTER (WHERE status = 'committed') / 1e6
           AS max_duration_s
FROM extract_runs GROUP BY 1
"""


def errors_per_run(stage_log: DataFrame, extract_runs: DataFrame) -> DataFrame:
    """Error lines attached to the run in progress: the latest window_hi not after ts."""
    runs = next_in_order(extract_runs.select("run_id", "status", "window_hi"), [], ["window_hi"],
                         "window_hi", "next_hi", bucket=F.to_date("window_hi"))
    errors = stage_log.where(is_error_line(F.col("message"))).select("ts", "stage")
    placed = assign_interval(errors, "ts", runs, "window_hi", "next_hi",
                             start_inclusive=True, end_inclusive=False)
    return placed.groupBy("run_id", "status").agg(
        F.count(F.lit(1)).alias("error_lines"), F.countDistinct("stage").alias("stages")) \
        .select("run_id", "status", "error_lines", "stages")


ERRORS_PER_RUN_SQL = f"""
WITH r AS (SELECT run_id, status, window_hi,
                  lead(window_hi) OVER (ORDER BY window_hi) AS next_hi FROM extract_runs),
e AS (SELECT ts, stage FROM stage_log WHERE {ERROR_LINE_SQL})
SELECT r.run_id, r.status, count(*) AS error_lines, count(DISTINCT e.stage) AS stages
FROM e JOIN r ON e.ts >= r.window_hi AND (r.next_hi IS NULL OR e.ts < r.next_hi)
GROUP BY 1, 2
"""


def extract_window_gaps(extract_runs: DataFrame) -> DataFrame:
    """Time ranges no committed extraction covered, adjacent windows merged.

    The windows of runs that did not commit are cut into elementary pieces at
    every committed window border inside them; pieces inside a committed window
    are dropped.  A remaining piece starts a gap unless another piece ends
    exactly where it starts, and each piece joins the latest gap start before it.
    """
    runs = extract_runs.select("run_id", "status", "window_lo", "window_hi")
    open_runs = runs.where(F.col("status") != "committed")
    done = runs.where(F.col("status") == "committed").select(
        F.col("window_lo").alias("c_lo"), F.col("window_hi").alias("c_hi"))
    # Committed borders falling strictly inside an uncovered window split it.
    borders = done.select(F.explode(F.array("c_lo", "c_hi")).alias("b")).where(F.col("b").isNotNull()) \
        .distinct()
    inner = assign_interval(borders, "b", open_runs.select(
        "run_id", F.col("window_lo").alias("o_lo"), F.col("window_hi").alias("o_hi")),
        "o_lo", "o_hi", end_inclusive=False).select("run_id", "b")
    points = open_runs.select("run_id", F.col("window_lo").alias("b")) \
        .unionByName(open_runs.select("run_id", F.col("window_hi").alias("b"))) \
        .unionByName(inner)
    pieces = next_in_order(points, ["run_id"], ["b"], "b", "piece_hi", bucket=F.lit(0),
                           with_flag="_has_next") \
        .where(F.col("_has_next")).select("run_id", F.col("b").alias("piece_lo"), "piece_hi")
    # A piece is covered when a committed window contains its end.
    probe = pieces.select("run_id", "piece_lo", "piece_hi")
    covered = assign_interval(probe, "piece_hi", done, "c_lo", "c_hi") \
        .select("run_id", "piece_hi").distinct()
    free = pieces.join(covered, ["run_id", "piece_hi"], "left_anti") \
        .join(open_runs.select("run_id", "status", "window_hi"), "run_id")
    ends = free.select(F.col("piece_hi").alias("piece_lo")).distinct().withColumn("_joined", F.lit(True))
    flagged = free.join(ends, "piece_lo", "left").withColumn(
        "_starts", F.col("_joined").isNull() | F.col("piece_lo").isNull()).drop("_joined")
    keyed = flagged.withColumn("_lo_key", F.coalesce("piece_lo", stamp(dt.datetime(1, 1, 1))))
    tagged = last_start_at_or_before(keyed, [], "_lo_key", "_starts", "_gap",
                                     bucket=F.to_date("_lo_key"))
    return tagged.groupBy("_gap").agg(
        F.min_by("piece_lo", "_lo_key").alias("gap_start"), F.max("piece_hi").alias("gap_end"),
        F.countDistinct("run_id").alias("runs"),
        F.max_by("status", "window_hi").alias("last_status")).drop("_gap")


EXTRACT_WINDOW_GAPS_SQL = """
WITH u AS (SELECT * FROM extract_runs WHERE status <> 'committed'),
c AS (SELECT window_lo AS c_lo, window_hi AS c_hi FROM extract_runs WHERE status = 'committed'),
b AS (SELECT c_lo AS b FROM c WHERE c_lo IS NOT NULL UNION SELECT c_hi FROM c),
pts AS (SELECT run_id, window_lo AS p FROM u UNION ALL SELECT run_id, window_hi FROM u
        UNION ALL SELECT u.run_id, b.b FROM u JOIN b
          ON (u.window_lo IS NULL OR b.b > u.window_lo) AND b.b < u.window_hi),
pc AS (SELECT run_id, p AS lo, lead(p) OVER (PARTITION BY run_id ORDER BY p NULLS FIRST) AS hi
       FROM pts),
free AS (SELECT pc.run_id, pc.lo, pc.hi, u.status, u.window_hi FROM pc JOIN u USING (run_id)
         WHERE pc.hi IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c
               WHERE (c.c_lo IS NULL OR c.c_lo < pc.hi) AND pc.hi <= c.c_hi)),
f AS (SELECT *, CASE WHEN lo IS NOT NULL AND lo IN (SELECT hi FROM free) THEN 0 ELSE 1 END AS s
      FROM free),
g AS (SELECT *, sum(s) OVER (ORDER BY lo NULLS FIRST, hi) AS grp FROM f)
SELECT min(lo) AS gap_start, max(hi) AS gap_end, count(DISTINCT run_id) AS runs,
       arg_max(status, window_hi) AS last_status
FROM g GROUP BY grp
"""

CHANGE_HISTORY_START = dt.datetime(2024, 9, 1)


def change_ts(df: DataFrame):
    """The later of the two audit stamps, ignoring nulls."""
    return F.greatest(F.col("created_at"), F.col("last_updated"))


def extraction_latency_by_day(sales_order: DataFrame,
                              since: dt.datetime = CHANGE_HISTORY_START) -> DataFrame:
    """Per landing day, how long changes waited from their stamp to their batch."""
    changed = sales_order.withColumn("change_ts", change_ts(sales_order)) \
        .where(F.col("change_ts") >= stamp(since))
    latency = seconds_between(F.col("change_ts"), F.col("batch_ts"))
    return changed.groupBy(F.to_date("batch_ts").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(latency).alias("avg_latency_s"),
        F.max(latency).alias("max_latency_s"))


EXTRACTION_LATENCY_BY_DAY_SQL = """
WITH c AS (SELECT batch_ts, greatest(created_at, last_updated) AS change_ts FROM sales_order)
SELECT CAST(batch_ts AS DATE) AS batch_date, count(*) AS rows,
       avg(epoch_us(batch_ts) - epoch_us(change_ts)) / 1e6 AS avg_latency_s,
       max(epoch_us(batch_ts) - epoch_us(change_ts)) / 1e6 AS max_latency_s
FROM c WHERE change_ts >= TIMESTAMP '2024-09-01 00:00:00' GROUP BY 1
"""


def due_batches(extract_runs: DataFrame) -> DataFrame:
    """(piece_lo, piece_hi, due_batch_ts): pieces of time that don't overlap, and the first batch due for each.

    Windows may overlap, and one without a start reaches back for ever; of those
    that hold a piece, the one that ends first was the first chance to land its
    changes.  Works on the control table only, which has a row per run.
    """
    windows = extract_runs.select("window_lo", "window_hi").where("window_lo is null or window_lo < window_hi").distinct()
    points = windows.select(F.explode(F.array("window_lo", "window_hi")).alias("piece_hi")).where("piece_hi is not null").distinct()
    pieces = next_in_order(points.withColumn("all", F.lit(0)), ["all"], ["piece_hi"], "piece_hi", "next", F.to_date("piece_hi"))
    pieces = pieces.where("next is not null").select(F.col("piece_hi").alias("piece_lo"), F.col("next").alias("piece_hi")) \
        .unionByName(points.agg(F.min("piece_hi").alias("piece_hi")).select(
            F.lit(None).cast("timestamp_ntz").alias("piece_lo"), "piece_hi"))
    # windows with a start: those that hold the piece's end, by hour
    closed = assign_interval(pieces, "piece_hi", windows.where("window_lo is not null"), "window_lo", "window_hi") \
        .groupBy("piece_hi").agg(F.min("window_hi").alias("closed_hi"))
    # windows without a start: the next one to end
    ends = pieces.select("piece_lo", "piece_hi", F.lit(None).cast("timestamp_ntz").alias("open_hi")).unionByName(
        windows.where("window_lo is null").select(F.lit(None).cast("timestamp_ntz").alias("piece_lo"),
                                                  F.lit(None).cast("timestamp_ntz").alias("piece_hi"),
                                                  F.col("window_hi").alias("open_hi")))
    ahead = Window.orderBy(F.coalesce("piece_hi", "open_hi")).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return ends.withColumn("next_open", F.min("open_hi").over(ahead)).where("piece_hi is not null") \
        .join(closed, "piece_hi", "left") \
        .select("piece_lo", "piece_hi", F.least("next_open", "closed_hi").alias("due_batch_ts")) \
        .where("due_batch_ts is not null")


def late_landed_rows(sales_order: DataFrame, extract_runs: DataFrame) -> DataFrame:
    """Order rows landed after the batch that was first due to pick up their change: one row for each."""
    rows = sales_order.withColumn("change_ts", change_ts(sales_order)) \
        .where(F.col("change_ts").isNotNull()) \
        .select("sales_order_id", "batch_ts", "change_ts")
    placed = assign_interval(rows, "change_ts", due_batches(extract_runs), "piece_lo", "piece_hi")
    late = placed.where(F.col("batch_ts") > F.col("due_batch_ts"))
    delay = F.floor(F.timestamp_diff("MICROSECOND", F.col("due_batch_ts"), F.col("batch_ts"))
                    / F.lit(1_000_000)).cast("bigint")
    return late.select("sales_order_id", "batch_ts", "change_ts", "due_batch_ts",
                       delay.alias("delay_seconds"))


LATE_LANDED_ROWS_SQL = """
WITH c AS (SELECT sales_order_id, batch_ts, greatest(created_at, last_updated) AS change_ts
           FROM sales_order WHERE coalesce(created_at, last_updated) IS NOT NULL),
t AS (SELECT DISTINCT change_ts FROM c),
due AS (SELECT t.change_ts, min(r.window_hi) AS due_batch_ts
        FROM t JOIN extract_runs r ON (r.window_lo IS NULL OR t.change_ts > r.window_lo) AND t.change_ts <= r.window_hi
        GROUP BY 1)
SELECT sales_order_id, batch_ts, change_ts, due_batch_ts,
       CAST(floor((epoch_us(batch_ts) - epoch_us(due_batch_ts)) / 1e6) AS BIGINT) AS delay_seconds
FROM c JOIN due USING (change_ts) WHERE batch_ts > due_batch_ts
"""
