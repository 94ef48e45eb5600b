"""Reading and writing: source tables, the raw JSON zone, the staged Parquet zone and the warehouse."""
