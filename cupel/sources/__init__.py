"""Data sources and sinks: landing CSV files, Parquet extracts and the warehouse."""
