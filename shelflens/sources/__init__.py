"""Readers and writers: Parquet tables, delimited text, JSON, JDBC and the table store."""
