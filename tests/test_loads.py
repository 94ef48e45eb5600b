"""Which load holds which batch: repeated, late and half-finished loads leave every source row once."""

import pytest

from ordermart.functions.stamps import stamp
from ordermart.operators.star import fact_sales_order
from ordermart.plans import load as loading
from ordermart.plans import pipeline
from ordermart.schemas import STAR_TABLES
from ordermart.session import run_folder
from ordermart.sources import loads, raw_zone, staged_zone, warehouse
from ordermart.streaming import jobs as streams
from tests.conftest import rows_of
from tests.test_pipeline import B1, B2, B3, history as history, order_row

DRAIN = {"availableNow": True}


def contents(spark, zones):
    return {t: rows_of(warehouse.read(spark, zones.warehouse, t).drop("load_id")) for t in STAR_TABLES}


def with_orders(spark, tables, *rows):
    added = spark.createDataFrame(list(rows), tables["sales_order"].schema)
    return {**tables, "sales_order": tables["sales_order"].unionByName(added)}


def test_a_late_row_of_a_loaded_batch_reloads_that_batch_only(spark, history):
    zones, once = (pipeline.Zones.under(run_folder(spark, n)) for n in ("late-row", "at-once"))
    pipeline.run_batches(spark, history, zones)
    complete = with_orders(spark, history, order_row(12, B1), order_row(12, B1))
    for _ in range(2):  # the second run finds nothing to do
        pipeline.run_batches(spark, complete, zones)
        held = loads.history(spark, zones.warehouse).groupBy("batch_ts").count().collect()
        assert {r.batch_ts: r["count"] for r in held} == {B1: 2, B2: 1, B3: 1}
    pipeline.run_batches(spark, complete, once)
    assert contents(spark, zones) == contents(spark, once)
    assert warehouse.read(spark, zones.warehouse, "fact_sales_order").count() == 4


def test_a_load_that_stops_half_way_never_shows(spark, history, monkeypatch):
    zones, once = (pipeline.Zones.under(run_folder(spark, n)) for n in ("stopped", "at-once"))
    pipeline.run_batches(spark, history, zones)
    before, complete = contents(spark, zones), with_orders(spark, history, order_row(12, B1))
    append = warehouse.append

    def failing(rows, root, table, **kwargs):
        if table == "fact_sales_order":
            raise RuntimeError("lost")
        append(rows, root, table, **kwargs)

    monkeypatch.setattr(loading.warehouse, "append", failing)
    with pytest.raises(RuntimeError):
        pipeline.run_batches(spark, complete, zones)
    monkeypatch.undo()
    assert contents(spark, zones) == before
    pipeline.run_batches(spark, complete, zones)
    pipeline.run_batches(spark, complete, once)
    assert contents(spark, zones) == contents(spark, once)


def test_windows_extracted_again_are_streamed_once(spark, history):
    zones, once = (pipeline.Zones.under(run_folder(spark, n)) for n in ("streamed", "at-once"))
    for run_id, grown in enumerate((history, history, with_orders(spark, history, order_row(12, B1)))):
        pipeline.extract_window(spark, lambda t, grown=grown: grown[t], zones, run_id, None, B3)
        streams.stream_star_refresh(spark, zones, f"{zones.state}/checkpoint", DRAIN).awaitTermination()
        assert warehouse.read(spark, zones.warehouse, "fact_sales_order").count() == grown["sales_order"].count()
    assert [r["count"] for r in loads.history(spark, zones.warehouse).groupBy("batch_ts").count().collect()] == [2]
    landed = {t: df.withColumn("batch_ts", stamp(B3)) for t, df in grown.items()}
    pipeline.run_batches(spark, landed, once)
    assert contents(spark, zones) == contents(spark, once)


def test_a_replayed_batch_is_a_load_of_its_own(spark, history):
    zones = pipeline.Zones.under(run_folder(spark, "replayed"))
    pipeline.run_batches(spark, history, zones, step=None)
    before = contents(spark, zones)
    pipeline.replay_batch(spark, zones, B1)
    assert contents(spark, zones) == before
    newest = loads.current(spark, zones.warehouse).collect()
    assert len({r.load_id for r in newest if r.batch_ts != B1}) == 1 and len({r.load_id for r in newest}) == 2
    with pytest.raises(ValueError):
        pipeline.replay_batch(spark, zones, B1.replace(year=2020))


def test_a_rebuild_takes_the_place_of_all_loads(spark, history):
    zones = pipeline.Zones.under(run_folder(spark, "rebuilt"))
    pipeline.run_batches(spark, history, zones)
    pipeline.warehouse_rebuild(spark, history, zones, B3, B3.date())
    fact = warehouse.read(spark, zones.warehouse, "fact_sales_order")
    assert {r.batch_ts for r in fact.collect()} == {B3} and fact.count() == 2
    later = B3.replace(day=10)
    pipeline.run_batches(spark, with_orders(spark, history, order_row(12, later)), zones)
    assert warehouse.read(spark, zones.warehouse, "fact_sales_order").count() == 3


def test_only_the_folders_of_new_batches_are_read(spark, history):
    zones = pipeline.Zones.under(run_folder(spark, "folders"))
    orders = with_orders(spark, history, order_row(12, B2))["sales_order"]
    raw_zone.land_batches(orders, zones.raw, "sales_order")
    ids = lambda *stamps: {f.split("batch_id=")[1].split("/")[0] for f in
                           raw_zone.read_batches(spark, zones.raw, "sales_order", list(stamps)).inputFiles()}
    assert ids(B2) == {raw_zone.python_batch_id(B2)} and ids(B1, B2, B3) == set(map(raw_zone.python_batch_id, (B1, B2, B3)))
    assert raw_zone.read_batches(spark, zones.raw, "sales_order", [B1.replace(year=2020)]).count() == 0


def test_a_growing_table_is_read_from_few_folders(spark):
    from ordermart.sources.growing import GrowingTable
    table = GrowingTable(spark, run_folder(spark, "growing"), spark.range(0).schema, merge_every=3)
    for i in range(8):
        table.append(spark.range(i, i + 1))
        assert sorted(r.id for r in table.read().collect()) == list(range(i + 1)) and len(table._folders()[1]) <= 4
    assert table._folders()[0] == 2 or table._folders()[0] == 3
    # a generation whose base is unfinished does not count
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.root}/000009/base")
    assert table.read().count() == 8


def test_fact_rows_are_written_by_the_tasks_that_read_them(spark, history):
    root = run_folder(spark, "unmoved")
    rows = with_orders(spark, history, *(order_row(i, B1) for i in range(30)))["sales_order"]
    fact = fact_sales_order(rows.repartition(3))
    staged_zone.stage_table(fact, f"{root}/staged", "fact_sales_order", "one")
    warehouse.append(fact, f"{root}/warehouse", "fact_sales_order", replace_batches=True, load_id="one")
    for zone in ("staged", "warehouse"):
        stored = spark.read.parquet(f"{root}/{zone}/fact_sales_order/load_id=one")
        assert stored.count() == 32 and len(stored.inputFiles()) == 3
