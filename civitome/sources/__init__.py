"""Data sources and sinks: Parquet tables, delimited files and generated records."""
