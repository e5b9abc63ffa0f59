"""Readers and writers: raw Parquet exports, CSV, JDBC and the published catalog."""
