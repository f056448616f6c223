"""Readers and writers: Parquet tables, CSV, roster lines and JSON results."""
