"""Readers and writers: Parquet table versions, CSV, JSON lines, JDBC."""
