"""Stages that hand each other paths, and personal data erased from every stored copy."""

import pytest
from pyspark.sql import functions as F

from ordermart.functions.stamps import stamp
from ordermart.plans import erasure, handover, pipeline
from ordermart.session import run_folder
from ordermart.sources import raw_zone, warehouse
from tests.test_loads import contents
from tests.test_pipeline import B1, B2, B3, history as history


def test_stages_work_from_the_paths_they_are_handed(spark, history):
    zones, once = (pipeline.Zones.under(run_folder(spark, n)) for n in ("paths", "at-once"))
    found = {(r.batch_ts, r.stage, r.path.rsplit("/", 1)[1]): r.row_count for r in handover.run(spark, history, zones).collect()}
    assert len(found) == 3 * 14
    assert found[B1, "extract", "staff"] == 3 and found[B2, "extract", "sales_order"] == 0
    assert found[B2, "transform", "dim_staff.parquet"] == 2 and found[B3, "transform", "dim_date.parquet"] == 0
    paths = {r.path for r in handover.paths(spark, zones).where(F.col("batch_ts") == stamp(B1)).collect()}
    assert "data/by time/2024/09-September/01/00:00:20.369369/fact_sales_order.parquet" in paths
    pipeline.run_batches(spark, history, once)
    assert contents(spark, zones) == contents(spark, once)

    listed = handover.paths(spark, zones)
    handover.load(spark, zones, listed.where((F.col("stage") == "transform") & (F.col("batch_ts") == stamp(B1))))  # again
    assert contents(spark, zones) == contents(spark, once)
    lost = listed.where("stage = 'extract' AND path LIKE '%/design'").limit(1).withColumn("path", F.regexp_replace("path", "/[0-9:]+[.][0-9]+/", "/23:59:59.000000/"))
    with pytest.raises(FileNotFoundError, match="design"):
        handover.transform(spark, zones, lost)


def test_erased_staff_leave_no_copy_and_do_not_come_back(spark, history, monkeypatch):
    zones = pipeline.Zones.under(run_folder(spark, "erasure"))
    for name, df in history.items():
        raw_zone.land_batches(df, zones.raw, name)
    raw_zone.merge_days(spark, zones.raw, "staff")
    read = lambda: {t: raw_zone.decode(raw_zone.read_raw(spark, zones.raw, t), t) for t in history}
    pipeline.run_batches(spark, read(), zones)
    before = {(r.batch_ts, r.staff_id, r.department_id) for r in read()["staff"].collect()}
    assert erasure.copies_left(spark, zones, [1, 99]) > 0
    put_back, stopped = erasure._put_back, []

    def stopping(spark, zones, folder, copy, fmt):
        if not stopped:  # the folder's files are gone, the copy is not written back yet
            stopped.append(spark.read.parquet(copy).limit(0).write.mode("overwrite").json(folder))
            raise RuntimeError("lost")
        put_back(spark, zones, folder, copy, fmt)

    monkeypatch.setattr(erasure, "_put_back", stopping)
    with pytest.raises(RuntimeError):
        erasure.erase_staff(spark, zones, [1, 99])
    for _ in range(2):
        erasure.erase_staff(spark, zones, [1, 99])
    assert {(r.batch_ts, r.staff_id, r.department_id) for r in read()["staff"].collect()} == before

    def names():
        loaded = warehouse.read(spark, zones.warehouse, "dim_staff")
        return {(r.staff_id, r.first_name, r.last_name) for df in (read()["staff"], loaded) for r in df.collect()}

    clean = {(1, None, None), (2, "Ann ", "Lee"), (3, "Ann ", "Lee")}
    assert names() == clean
    assert {r.department_name for r in warehouse.read(spark, zones.warehouse, "dim_staff").where("staff_id = 1").collect()} == {"Sales", "Sales EU", "Ops"}
    # the source still has the values: neither a repeated extraction nor a repeated load stores them
    pipeline.extract_window(spark, lambda t: history[t], zones, 1, None, B3)
    pipeline.run_batches(spark, history, zones)
    assert names() == clean and erasure.copies_left(spark, zones, [1]) == 0
