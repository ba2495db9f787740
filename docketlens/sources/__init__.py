"""Readers and writers: the Parquet tables, raw JSON lines, service pages, maps."""
