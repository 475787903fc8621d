"""Table sources and sinks: Parquet, CSV, SQL databases and shared storage."""
