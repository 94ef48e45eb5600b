"""Source scans: bounds filter at the source, and only then."""

import datetime as dt

from ordermart.schemas import CURRENCY
from ordermart.session import run_folder
from ordermart.sources.source import scan_parquet_source

T1, T2 = dt.datetime(2024, 9, 1), dt.datetime(2024, 9, 2)


def test_bounds_filter_at_the_source_and_only_when_given(spark):
    folder = run_folder(spark, "source")
    spark.createDataFrame([(1, "GBP", T1, None, T2), (2, "USD", T1, T2, T2), (3, "EUR", None, None, T2)], CURRENCY) \
        .write.parquet(f"{folder}/currency.parquet")
    ids = lambda **bounds: sorted(r.currency_id for r in scan_parquet_source(spark, folder, "currency", **bounds).collect())
    assert ids() == [1, 2, 3] and ids(lo=T1) == [2] and ids(hi=T1) == [1] and ids(lo=T1, hi=T2) == [2]
    plan = scan_parquet_source(spark, folder, "currency", lo=T1)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(GreaterThan(created_at" in plan
