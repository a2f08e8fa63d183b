"""Readers and writers: Parquet tables, per-index folders, SQL databases, object files and streams."""
