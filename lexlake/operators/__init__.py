"""Batch DataFrame transformations. They accept raw logs, including duplicate rows and null values."""
