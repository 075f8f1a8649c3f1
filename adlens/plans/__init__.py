"""Runnable jobs: each takes (spark, data_dir), reads the raw tables and returns a DataFrame."""
