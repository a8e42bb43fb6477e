"""Readers and writers: Parquet tables, CSV exports and landing lines."""
