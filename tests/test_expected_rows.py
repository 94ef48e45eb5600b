"""Reports on small tables, with expected rows worked out by hand."""

import datetime as dt

from ordermart.plans import history, quality, runs
from ordermart.schemas import DEPARTMENT, EXTRACT_RUNS, SALES_ORDER, STAFF, STAGE_LOG


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 9, 1) + dt.timedelta(minutes=minute)


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def run(number, lo, hi, status):
    return (number, None if lo is None else at(lo), at(hi), None, status, [])


def order(key, staff, batch, units=1):
    return (key, at(0), at(0), 1, staff, 3, units, None, 1, None, None, 4, at(batch))


def test_gaps_join_windows_that_touch_and_leave_out_what_was_covered(spark):
    rows = [run(1, None, 5, "committed"), run(2, 5, 10, "failed"), run(3, 10, 15, "failed"), run(4, 15, 20, "committed"),
            run(5, 20, 30, "failed"), run(6, 20, 25, "committed"), run(7, 30, 35, "committed"), run(8, 35, 40, "pending")]
    got = {tuple(r) for r in runs.extract_window_gaps(table(spark, rows, EXTRACT_RUNS)).collect()}
    assert got == {(at(5), at(15), 2, "failed"), (at(25), at(30), 1, "failed"), (at(35), at(40), 1, "pending")}


def test_error_lines_belong_to_the_latest_run_before_them(spark):
    log = [(at(4), "extract", "ERROR before any run"), (at(5), "extract", "ERROR at the start"), (at(9), "load", "Failed to load"),
           (at(9), "load", "Failed to load"), (at(10), "load", "error in lower case"), (at(99), "load", "Exception")]
    log.append((at(12), "transform", "INFO fine"))
    rows = [run(1, None, 5, "committed"), run(2, 5, 10, "failed"), run(3, 10, 15, "pending")]
    got = {tuple(r) for r in runs.errors_per_run(table(spark, log, STAGE_LOG), table(spark, rows, EXTRACT_RUNS)).collect()}
    assert got == {(1, "committed", 3, 2), (3, "pending", 1, 1)}


def test_images_landed_again_are_counted_by_copies_and_batches(spark):
    rows = [order(1, 2, 5), order(1, 2, 5), order(2, None, 5), order(2, None, 10), order(3, 2, 5), order(3, 2, 10, units=9)]
    got = {tuple(r) for r in quality.duplicate_landed_rows(table(spark, rows, SALES_ORDER)).collect()}
    assert got == {(1, at(0), 2, 1, at(5), at(5)), (2, at(0), 2, 2, at(5), at(10))}


def test_orders_count_for_the_department_at_their_time(spark):
    person = lambda key, department, batch: (key, "A", "B", department, None, at(0), at(batch), at(batch))
    named = lambda key, name, batch: (key, name, "Leeds", None, at(0), at(batch), at(batch))
    staff = [person(1, 1, 5), person(1, 2, 20), person(2, 9, 5), person(3, 2, 5)]
    departments = [named(1, "Sales", 5), named(1, "Sales UK", 10), named(2, "Tools", 15)]
    orders = [order(1, 1, 5), order(1, 1, 5), order(2, 1, 10), order(3, 1, 19), order(1, 1, 20),  # renamed at 10, moved at 20
              order(4, 2, 30),                   # a department that does not exist
              order(5, 3, 10), order(5, 3, 15),  # before and after the department was landed
              order(6, None, 30), order(7, 1, 4)]
    got = {tuple(r) for r in history.orders_by_department_at_order_time(
        table(spark, orders, SALES_ORDER), table(spark, staff, STAFF), table(spark, departments, DEPARTMENT)).collect()}
    assert got == {("Sales", 2, 1), ("Sales UK", 2, 2), ("Tools", 2, 2), (None, 4, 4)}
