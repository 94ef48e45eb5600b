"""Monitoring the pipeline's own stage log.

An error line is one whose message contains ERROR, Failed or Exception as
case-sensitive substrings (so `error`, `FAILED_CHECKS` and `exception_count`
alone do not count).  A stage alarms for every five-minute period, aligned to
the hour, holding at least one error line.

The stage is a low-cardinality key (three values), so every per-stage
sequence computation below splits the timeline into buckets as well, and all
counting aggregations combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.sequence import last_start_at_or_before, previous_in_order
from ordermart.plans.sqltext import ERROR_LINE_SQL

ERROR_TERMS = ("ERROR", "Failed", "Exception")
ALARM_PERIOD = "5 minutes"
ALARM_THRESHOLD = 1


def is_error_line(message: Column) -> Column:
    cond = None
    for term in ERROR_TERMS:
        part = message.contains(term)
        cond = part if cond is None else cond | part
    return cond


def error_log_filter(stage_log: DataFrame) -> DataFrame:
    return stage_log.where(is_error_line(F.col("message"))).select("ts", "stage", "message")


ERROR_LOG_FILTER_SQL = f"SELECT ts, stage, message FROM stage_log WHERE {ERROR_LINE_SQL}"


def error_periods(stage_log: DataFrame) -> DataFrame:
    """(stage, window_start, error_count) for every period with an error line."""
    errors = error_log_filter(stage_log)
    return errors.groupBy("stage", F.window("ts", ALARM_PERIOD).alias("w")).agg(
        F.count(F.lit(1)).alias("error_count")).select(
        "stage", F.col("w.start").alias("window_start"), "error_count")


def error_alarms(stage_log: DataFrame, threshold: int = ALARM_THRESHOLD) -> DataFrame:
    return error_periods(stage_log).where(F.col("error_count") >= threshold)


ERROR_ALARMS_SQL = f"""
SELECT stage, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS error_count
FROM stage_log WHERE {ERROR_LINE_SQL} GROUP BY 1, 2
"""


def alarm_episodes(stage_log: DataFrame) -> DataFrame:
    """Back-to-back alarming periods of a stage merged into episodes."""
    return _episodes(error_alarms(stage_log)).drop("first_count")


def _episodes(periods: DataFrame) -> DataFrame:
    """Episodes of alarming `periods`, with the error lines of all and of the first period.

    A period starts an episode when the period just before it did not alarm
    (an anti-join, no ordering needed); every period then takes the latest
    episode start at or before it.
    """
    prior = periods.select("stage", (F.col("window_start") + F.expr("INTERVAL 5 MINUTES"))
                           .alias("window_start")).withColumn("_follows", F.lit(True))
    flagged = periods.join(prior, ["stage", "window_start"], "left") \
        .withColumn("_starts", F.col("_follows").isNull()).drop("_follows")
    tagged = last_start_at_or_before(flagged, ["stage"], "window_start", "_starts",
                                     "episode_start", bucket=F.to_date("window_start"))
    return tagged.groupBy("stage", "episode_start").agg(
        (F.max("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("episode_end"),
        F.count(F.lit(1)).alias("periods"), F.sum("error_count").alias("error_count"),
        F.min_by("error_count", "window_start").alias("first_count"))


ALARM_EPISODES_SQL = f"""
WITH p AS (SELECT stage, time_bucket(INTERVAL 5 MINUTE, ts) AS ws, count(*) AS n
           FROM stage_log WHERE {ERROR_LINE_SQL} GROUP BY 1, 2),
f AS (SELECT *, CASE WHEN lag(ws) OVER (PARTITION BY stage ORDER BY ws) = ws - INTERVAL 5 MINUTE
                THEN 0 ELSE 1 END AS s FROM p),
g AS (SELECT *, sum(s) OVER (PARTITION BY stage ORDER BY ws) AS grp FROM f)
SELECT stage, min(ws) AS episode_start, max(ws) + INTERVAL 5 MINUTE AS episode_end,
       count(*) AS periods, sum(n) AS error_count
FROM g GROUP BY stage, grp
"""


def alarm_events(periods: DataFrame) -> DataFrame:
    """`stage, event_ts, state, error_count`: when each stage starts to alarm (ALARM) and is quiet again (OK).

    `periods` has one row per stage and period with log lines: window_start, error_count
    and last_ts, the latest line in it.  A stage is quiet again once a whole period
    without error lines has passed; the log shows that when any stage's line is later.
    """
    episodes = _episodes(periods.where(F.col("error_count") >= ALARM_THRESHOLD).select("stage", "window_start", "error_count"))
    now = periods.agg(F.max("last_ts").alias("now"))  # one row
    start = F.struct(F.col("episode_start").alias("event_ts"), F.lit("ALARM").alias("state"), F.col("first_count").alias("error_count"))
    end = F.struct((F.col("episode_end") + F.expr("INTERVAL 5 MINUTES")).alias("event_ts"), F.lit("OK").alias("state"), "error_count")
    events = episodes.select("stage", F.explode(F.array(start, end)).alias("e")).select("stage", "e.*")
    return events.join(F.broadcast(now), (F.col("state") == "ALARM") | (F.col("event_ts") <= F.col("now"))).drop("now")


ALARM_EVENTS_SQL = f"""
WITH p AS (SELECT stage, time_bucket(INTERVAL 5 MINUTE, ts) AS ws, count(*) AS n
           FROM stage_log WHERE {ERROR_LINE_SQL} GROUP BY 1, 2),
marked AS (SELECT *, (lag(ws) OVER (PARTITION BY stage ORDER BY ws) IS DISTINCT FROM ws - INTERVAL 5 MINUTE)::INT AS starts FROM p),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY stage ORDER BY ws) AS k FROM marked),
episodes AS (SELECT stage, min(ws) AS alarm, max(ws) + INTERVAL 10 MINUTE AS quiet, arg_min(n, ws) AS first, sum(n)::BIGINT AS total
             FROM numbered GROUP BY stage, k)
SELECT stage, alarm AS event_ts, 'ALARM' AS state, first AS error_count FROM episodes
UNION ALL SELECT stage, quiet, 'OK', total FROM episodes WHERE quiet <= (SELECT max(ts) FROM stage_log)
"""


def error_counts_by_stage_day(stage_log: DataFrame) -> DataFrame:
    err = is_error_line(F.col("message"))
    return stage_log.groupBy("stage", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(err).alias("error_lines"),
        F.countDistinct(F.when(err, F.col("message"))).alias("distinct_errors"))


ERROR_COUNTS_BY_STAGE_DAY_SQL = f"""
SELECT stage, CAST(ts AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE {ERROR_LINE_SQL}) AS error_lines,
       count(DISTINCT message) FILTER (WHERE {ERROR_LINE_SQL}) AS distinct_errors
FROM stage_log GROUP BY 1, 2
"""


def first_line(message: Column) -> Column:
    """The message up to, not including, its first line break."""
    return F.substring_index(message, "\n", 1)


def top_error_messages(stage_log: DataFrame, n: int = 5) -> DataFrame:
    from pyspark.sql import Window
    counted = error_log_filter(stage_log).groupBy(
        "stage", first_line(F.col("message")).alias("first_line")).agg(
        F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("stage").orderBy(F.col("lines").desc(), F.col("first_line").asc())
    return counted.withColumn("rank", F.row_number().over(w).cast("int")) \
        .where(F.col("rank") <= n).select("stage", "rank", "first_line", "lines")


TOP_ERROR_MESSAGES_SQL = f"""
WITH c AS (SELECT stage, split_part(message, chr(10), 1) AS first_line, count(*) AS lines
           FROM stage_log WHERE {ERROR_LINE_SQL} GROUP BY 1, 2)
SELECT stage, CAST(row_number() OVER (PARTITION BY stage ORDER BY lines DESC, first_line) AS INTEGER)
       AS rank, first_line, lines FROM c QUALIFY rank <= 5
"""

SESSION_GAP_SECONDS = 60


def stage_run_sessions(stage_log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per stage, lines grouped into sessions split by more than `gap_seconds` of silence.

    Lines are first counted per stage and time stamp, with partial counts before
    the shuffle.  A stamp starts a session when the one before it is more than
    the gap away; each then belongs to the latest start at or before it.  Both
    steps run per stage and hour, with one summary row per hour carried on.
    """
    hour = F.date_trunc("hour", "ts")
    counted = stage_log.groupBy("stage", "ts").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_error_line(F.col("message"))).alias("error_lines"))
    with_prev = previous_in_order(counted, ["stage"], ["ts"], "ts", "_prev_ts", bucket=hour)
    starts = with_prev.withColumn(
        "_starts", F.col("_prev_ts").isNull()
        | (F.col("ts") > F.col("_prev_ts") + F.make_dt_interval(secs=F.lit(gap_seconds))))
    tagged = last_start_at_or_before(starts, ["stage"], "ts", "_starts", "session_start",
                                     bucket=hour)
    return tagged.groupBy("stage", "session_start").agg(
        F.max("ts").alias("session_end"), F.sum("lines").alias("lines"),
        F.sum("error_lines").alias("error_lines"))


STAGE_RUN_SESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT stage, ts FROM stage_log),
f AS (SELECT stage, ts, CASE WHEN lag(ts) OVER (PARTITION BY stage ORDER BY ts) >=
                              ts - INTERVAL 60 SECOND THEN 0 ELSE 1 END AS s FROM d),
g AS (SELECT stage, ts, sum(s) OVER (PARTITION BY stage ORDER BY ts) AS grp FROM f),
l AS (SELECT s.*, g.grp FROM stage_log s JOIN g ON s.stage = g.stage AND s.ts = g.ts)
SELECT stage, min(ts) AS session_start, max(ts) AS session_end, count(*) AS lines,
       count(*) FILTER (WHERE {ERROR_LINE_SQL}) AS error_lines
FROM l GROUP BY stage, grp
"""
