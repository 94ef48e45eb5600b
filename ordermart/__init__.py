"""Incremental sales-order analytics on Spark.

Order-processing source tables are extracted incrementally into a raw JSON
zone, reshaped into a star schema (one sales-order fact and six dimensions),
staged as Parquet and appended to a warehouse.  Batch jobs, Structured
Streaming jobs, data-quality checks, monitoring of the pipeline's own logs and
sales reports over the current state all run as Spark DataFrame plans.
"""

from ordermart.schemas import SOURCE_TABLES, STAR_TABLES, LOAD_ORDER

__all__ = ["SOURCE_TABLES", "STAR_TABLES", "LOAD_ORDER"]
