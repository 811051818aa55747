"""Readers and writers: input tables, the JSON archive, Parquet and JDBC tables, CSV exports."""
