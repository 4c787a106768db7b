"""Data sources and sinks: landed responses, Parquet tables and SQL databases."""
