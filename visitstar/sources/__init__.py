"""Readers and writers: JSON lines, CSV, partitioned Parquet, SAS transport, JDBC."""
