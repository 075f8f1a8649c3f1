"""Readers and writers: parquet tables, exported CSV files, and the warehouse."""
