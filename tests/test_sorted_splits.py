"""Tables stored by id, and even ranges of ids for parallel reads."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import shapes
from ordermart.session import run_folder
from ordermart.sources import sorted_tables, splits
from tests.conftest import assert_same


def test_ids_do_not_overlap_between_files_and_lookups_skip_the_rest(spark):
    path = run_folder(spark, "sorted")
    rows = spark.range(0, 20_000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("v"))
    sorted_tables.write_sorted(rows.unionByName(rows.where("k = 40")), path, "k", files=6)
    ranges = []
    for file in glob.glob(f"{path}/*.parquet"):
        ids = pq.read_table(file)["k"].to_pylist()
        assert ids == sorted(ids)
        ranges.append((ids[0], ids[-1]))
    ranges.sort()
    assert len(ranges) == 6 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    stored = spark.read.parquet(path)
    assert "EqualTo(k,40)" in stored.where("k = 40")._jdf.queryExecution().toString()
    assert sorted_tables.rows_per_id(stored, "k").where("row_id = 40 OR files > 1").collect() == [(40, 8, 1)]


def test_star_tables_keep_every_row(spark, small):
    assert_same(jobs.sorted_star_tables(spark, small), small, shapes.ROWS_PER_STAR_ID_SQL)


@pytest.mark.parametrize("ids, parts", [
    ([], 8), ([5] * 9, 8), ([1, 2], 8), (list(range(1000)), 8), (list(range(1000)), 1), ([7] * 700 + [10 ** k for k in range(18)] * 20, 8),
    ([-3, None, None, 4], 2), ([i * i for i in range(500)] + [3] * 90, 5)])
def test_ranges_are_even_and_cover_every_row_once(spark, ids, parts):
    rows = spark.createDataFrame([(i,) for i in ids], "id long")
    ranges = splits.even_splits(rows, "id", parts)
    got = sorted(splits.rows_per_split(rows, ranges).collect())
    assert [r.split_no for r in got] == list(range(1, len(got) + 1)) and len(got) == len(ranges) <= parts
    assert sum(r.row_count for r in got) == len(ids)
    if ids:
        assert got[0].lower_id is None and got[-1].upper_id is None
        assert all(a.upper_id == b.lower_id for a, b in zip(got, got[1:]))
        most = max(map(ids.count, set(ids)))
        assert all(0 < r.row_count <= 1.1 * len(ids) / parts + most for r in got)
