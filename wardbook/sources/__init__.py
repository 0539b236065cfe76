"""Data sources and sinks: Parquet inputs, CSV folders, stored tables and JDBC."""
