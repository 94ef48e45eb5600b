"""Columns that the source adds later reach the dimensions; rows from before show null."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ordermart.session import run_folder
from ordermart.sources import warehouse
from tests.test_pipeline import B1, STAMP


def address(aid, batch):
    return (aid, "1 Road", None, None, "Leeds", "LS1", "UK", "0113", STAMP, STAMP, batch)


def counterparty(cid, aid, batch):
    return (cid, "Acme", aid, None, None, STAMP, STAMP, batch)


def test_an_append_still_refuses_columns_that_no_load_announced(spark):
    root = run_folder(spark, "strict")
    rows = spark.range(1).select(F.col("id").alias("location_id"), F.lit(B1).cast("timestamp_ntz").alias("batch_ts"))
    warehouse.append(rows, root, "dim_location")
    with pytest.raises(warehouse.UnknownColumnError):
        warehouse.append(rows.withColumn("floor", F.lit("3")), root, "dim_location")
