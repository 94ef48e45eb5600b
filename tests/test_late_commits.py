"""Rows committed late at the source: each image is landed once, however old its stamp."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.functions.stamps import stamp
from ordermart.plans import late_commits, pipeline
from ordermart.schemas import SALES_ORDER
from ordermart.session import run_folder
from ordermart.sources.growing import GrowingTable
from tests.conftest import assert_same


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 9, day, hour, minute)


def order(oid, changed, batch, units=1):
    return (oid, changed, None, 1, 1, 1, units, None, None, None, "", None, batch)


ROWS = [order(1, at(1), at(5, 1)), order(2, None, at(5, 1)), order(1, at(1), at(5, 2)),
        order(3, at(4), at(5, 2)),          # late, inside the overlap
        order(4, at(1), at(5, 2)),          # late, before the overlap: the next date's first extraction
        order(5, at(5, 2, 30), at(5, 3)), order(5, at(5, 2, 30), at(5, 3), units=2),
        order(6, at(6, 1), at(6, 1)),
        order(7, at(1), at(6, 2))]          # no later date to land it
EXPECTED = [(1, at(5, 1), False, 1), (3, at(5, 2), True, 1), (4, at(6, 1), True, 1), (5, at(5, 3), False, 1),
            (5, at(5, 3), False, 2), (6, at(6, 1), False, 1)]


def landed(spark, zones):
    return sorted((r.sales_order_id, r.landed_at, r.late, r.units_sold) for r in late_commits.landed_images(spark, zones).collect())


def zones_of(spark):
    return pipeline.Zones.under(run_folder(spark, "late"))


def test_each_image_lands_once_also_after_a_stop(spark, monkeypatch):
    rows, zones = spark.createDataFrame(ROWS, SALES_ORDER), zones_of(spark)
    append = GrowingTable.append
    with monkeypatch.context() as stopped:
        stopped.setattr(GrowingTable, "append", lambda self, rows: 1 / 0 if "landed_images" in self.root else append(self, rows))
        with pytest.raises(ZeroDivisionError):
            late_commits.catch_up(spark, rows, zones)
    for _ in range(2):
        late_commits.catch_up(spark, rows, zones, step_days=1)
        assert landed(spark, zones) == EXPECTED


def test_a_later_step_leaves_out_what_was_dealt_with(spark, monkeypatch):
    seen, extract = [], late_commits.extract
    monkeypatch.setattr(late_commits, "extract", lambda spark, rows, *rest: seen.append(rows.count()) or extract(spark, rows, *rest))
    rows, zones = spark.createDataFrame(ROWS, SALES_ORDER), zones_of(spark)
    late_commits.catch_up(spark, rows, zones, step_days=1)
    assert landed(spark, zones) == EXPECTED and seen == [9, 7]  # the first extraction of the first date settled two rows


def test_live_extractions_give_the_same(spark):
    rows, zones = spark.createDataFrame(ROWS, SALES_ORDER), zones_of(spark)
    for now in sorted({r[-1] for r in ROWS}):
        here = rows.where(F.col("batch_ts") <= stamp(now)).withColumn("batch_ts", stamp(now))
        for _ in range(2):
            late_commits.extract(spark, here, zones, spark.range(1).select(stamp(now).alias("batch_ts")))
    assert landed(spark, zones) == EXPECTED


def test_matches_the_rule_stated_in_sql(spark, small):
    assert_same(jobs.extract_late_commits(spark, small), small, late_commits.LATE_COMMITS_SQL)
