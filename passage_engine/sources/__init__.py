"""Scans and sinks: Parquet tables, uploaded files and document folders."""
