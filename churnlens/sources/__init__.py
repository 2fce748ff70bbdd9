"""Readers and writers: Parquet tables, CSV files and raw landing lines."""
