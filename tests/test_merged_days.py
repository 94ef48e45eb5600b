"""Merging a day's small landed files: rows stay, batches stay replaceable, a stop changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ordermart.plans import scans
from ordermart.schemas import SOURCE_TABLES
from ordermart.session import COALESCING, run_folder
from ordermart.sources import raw_zone
from tests.test_pipeline import B1, B2, frames, staff_row


def landed(spark, root, *stamps):
    rows = raw_zone.read_batches(spark, root, "staff", list(stamps)) if stamps else raw_zone.read_raw(spark, root, "staff")
    return sorted((r.batch_ts, r.staff_id, r.first_name, r.last_updated) for r in raw_zone.decode(rows, "staff").collect())


def test_landed_files_are_compressed_unless_they_must_be_splittable(spark):
    staff = frames(spark, staff=[staff_row(1, 1, B1), staff_row(2, None, B2)])["staff"]
    for splittable, ending in ((False, ".json.gz"), (True, ".json")):
        root = run_folder(spark, "compressed")
        raw_zone.land_batches(staff, root, "staff", splittable)
        files = raw_zone.read_raw(spark, root, "staff").inputFiles()
        assert len(files) == 2 and all(f.endswith(ending) for f in files)
        assert [r[1] for r in landed(spark, root)] == [1, 2]


def test_rows_move_between_tasks_before_they_are_encoded(spark):
    staff = frames(spark, staff=[staff_row(1, 1, B1)])["staff"]
    plan = raw_zone.encoded_batches(staff, run_folder(spark, "moved"), "staff")._jdf.queryExecution().optimizedPlan().toString()
    encoding, _, moved = plan.partition("RebalancePartitions")
    assert "date_format" in encoding and moved and "date_format" not in moved


def test_distinct_rows_of_a_day_are_counted_by_short_digests(spark):
    root = run_folder(spark, "digests")
    staff = frames(spark, staff=[staff_row(1, 1, B1), staff_row(1, 1, B1), staff_row(1, None, B1), staff_row(2, 1, B1)])["staff"]
    for name in SOURCE_TABLES:
        raw_zone.land_batches(staff if name == "staff" else spark.createDataFrame([], SOURCE_TABLES[name]), root, name)
    days = scans.landed_days(spark, root)
    assert [(r.table_name, r.batches, r.row_count, r.distinct_rows) for r in days.collect()] == [("staff", 1, 4, 3)]
    assert "sha2(" in days._jdf.queryExecution().optimizedPlan().toString()


def test_folders_of_small_batches_are_made_by_several_tasks(spark):
    root, before = run_folder(spark, "spread"), spark.conf.get(COALESCING)
    stamps = [B2 + dt.timedelta(minutes=5 * i) for i in range(24)]
    raw_zone.land_batches(frames(spark, staff=[staff_row(1, 1, ts) for ts in stamps])["staff"], root, "staff")
    files = raw_zone.read_raw(spark, root, "staff").inputFiles()
    tasks = {f.rsplit("/", 1)[1].split("-")[1] for f in files}
    assert len(files) == 24 and len(tasks) > 1 and spark.conf.get(COALESCING) == before


def test_a_batch_too_large_for_one_task_is_landed_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(raw_zone, "TASK_ROWS", 1000)
    monkeypatch.setattr(raw_zone, "PIECE_ROWS", 500)
    root, large, small = run_folder(spark, "pieces"), dt.datetime(2024, 9, 1), dt.datetime(2024, 9, 2)
    rows = frames(spark, staff=[staff_row(i * 1000, 1, large) for i in range(4000)] + [staff_row(i * 1000, 1, small) for i in range(900)])["staff"]
    raw_zone.land_batches(rows.coalesce(1), root, "staff")
    landed = raw_zone.read_raw(spark, root, "staff")
    files = landed.select("batch_id", F.input_file_name().alias("file")).groupBy("batch_id") \
        .agg(F.count_distinct("file").alias("n")).orderBy("batch_id").collect()
    assert files[0].n > 1 and files[1].n == 1
    assert raw_zone.decode(landed, "staff").exceptAll(rows).isEmpty() and landed.count() == 4900
