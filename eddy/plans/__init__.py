"""End-to-end jobs. Each takes a Spark session and a data folder holding the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame."""
