"""Operators on small hand-built inputs, checked against brute-force Python versions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ordermart.functions.calendar import calendar_extension, dim_date
from ordermart.operators.intervals import assign_interval
from ordermart.operators.sequence import (last_start_at_or_before, next_in_order,
                                          previous_in_order)
from ordermart.operators.versions import effective_versions, latest_versions, version_history

T0 = dt.datetime(2024, 9, 1)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_latest_versions_orders_by_batch_then_update_with_nulls_lowest(spark):
    rows = [
        (1, ts(5), None, "a"), (1, ts(5), ts(1), "b"), (1, ts(1), ts(9), "c"),   # b wins
        (2, ts(3), None, "x"), (2, ts(3), None, "x"),                            # exact repeat
        (3, ts(2), ts(2), "p"), (3, ts(7), None, "q"),                           # later batch wins
    ]
    df = spark.createDataFrame(rows, "k long, batch_ts timestamp_ntz, last_updated timestamp_ntz, v string")
    got = {r.k: r.v for r in latest_versions(df, ["k"]).collect()}
    assert got == {1: "b", 2: "x", 3: "q"}
    assert latest_versions(df, ["k"]).columns == df.columns


def _random_series(n, groups, seed):
    rnd = random.Random(seed)
    return [(rnd.choice(groups), ts(rnd.randint(0, 60 * 24 * 4)), i) for i in range(n)]


def test_next_and_previous_match_brute_force_across_day_buckets(spark):
    rows = _random_series(300, ["a", "b", "c"], 1)
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz, id long")
    nxt = next_in_order(df, ["g"], ["t", "id"], "id", "nxt", bucket=F.to_date("t"))
    prv = previous_in_order(df, ["g"], ["t", "id"], "id", "prv", bucket=F.to_date("t"))
    got_n = {r.id: r.nxt for r in nxt.collect()}
    got_p = {r.id: r.prv for r in prv.collect()}
    for g in "abc":
        seq = sorted((t, i) for gg, t, i in rows if gg == g)
        for pos, (_, i) in enumerate(seq):
            assert got_n[i] == (seq[pos + 1][1] if pos + 1 < len(seq) else None)
            assert got_p[i] == (seq[pos - 1][1] if pos > 0 else None)


def test_last_start_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("xy"), ts(rnd.randint(0, 60 * 24 * 5)), rnd.random() < 0.05) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz, s boolean")
    got = last_start_at_or_before(df, ["g"], "t", "s", "start", bucket=F.to_date("t")).collect()
    for r in got:
        starts = [t for g, t, s in rows if g == r.g and s and t <= r.t]
        assert r.start == (max(starts) if starts else None)


def test_assign_interval_handles_open_ends_and_borders(spark):
    windows = spark.createDataFrame(
        [(None, ts(10), 1), (ts(10), ts(15), 2), (ts(15), ts(300), 3)],
        "lo timestamp_ntz, hi timestamp_ntz, w long")
    points = spark.createDataFrame([(ts(-500),), (ts(10),), (ts(10.001),), (ts(15),), (ts(299),),
                                    (ts(301),)], "t timestamp_ntz")
    got = sorted((r.t, r.w) for r in assign_interval(points, "t", windows, "lo", "hi", how="left").collect())
    assert [w for _, w in got] == [1, 1, 2, 2, 3, None]


def test_version_history_intervals_chain_without_gaps(spark):
    rows = [(1, "d1", ts(0), ts(0)), (1, "d1", ts(0), ts(5)),       # repeat landed later
            (1, "d2", ts(3), ts(10)), (1, "d3", None, ts(20)),
            (2, "d9", ts(1), ts(1))]
    df = spark.createDataFrame(rows, "k long, dept string, last_updated timestamp_ntz, batch_ts timestamp_ntz")
    hist = sorted((r.k, r.valid_from, r.valid_to, r.is_current, r.dept)
                  for r in version_history(df, ["k"]).collect())
    assert hist == [(1, ts(0), ts(10), False, "d1"), (1, ts(10), ts(20), False, "d2"),
                    (1, ts(20), None, True, "d3"), (2, ts(1), None, True, "d9")]


def test_effective_versions_take_best_row_per_batch(spark):
    rows = [(1, "a", ts(1), ts(0)), (1, "b", ts(2), ts(0)), (1, "c", None, ts(5))]
    df = spark.createDataFrame(rows, "k long, v string, last_updated timestamp_ntz, batch_ts timestamp_ntz")
    got = sorted((r.valid_from, r.valid_until, r.v) for r in effective_versions(df, ["k"]).collect())
    assert got == [(ts(0), ts(5), "b"), (ts(5), None, "c")]


def test_calendar_days_leap_year_and_sunday(spark):
    assert dim_date(spark, dt.date(2023, 1, 1), dt.date(2023, 1, 5)).count() == 5
    leap = dim_date(spark, dt.date(2024, 2, 28), dt.date(2024, 3, 1)).collect()
    assert [r.date_id for r in leap] == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    sunday = dim_date(spark, dt.date(2024, 1, 7), dt.date(2024, 1, 7)).first()
    assert (sunday.day_of_week, sunday.day_name, sunday.month_name, sunday.quarter) == (7, "Sunday", "January", 1)
    assert dim_date(spark, dt.date(2024, 1, 7), dt.date(2024, 1, 1)).count() == 0


def test_calendar_extension_thresholds():
    today = dt.date(2024, 9, 1)
    assert calendar_extension(None, today) == (dt.date(2020, 1, 1), dt.date(2039, 9, 1))
    near = today + dt.timedelta(days=5111)
    far = today + dt.timedelta(days=5112)
    assert calendar_extension(near, today) == (near + dt.timedelta(days=1), dt.date(2074, 9, 1))
    assert calendar_extension(far, today) is None


def test_running_total_matches_brute_force(spark):
    from ordermart.operators.sequence import running_total
    rnd = random.Random(3)
    rows = [(rnd.choice("pq"), ts(rnd.randint(0, 60 * 24 * 6)), rnd.randint(0, 9)) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz, v long")
    got = running_total(df, ["g"], "t", "v", "total", bucket=F.to_date("t")).collect()
    for r in got:
        assert r.total == sum(v for g, t, v in rows if g == r.g and t <= r.t)
