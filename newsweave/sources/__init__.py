"""Readers and writers: stored Parquet tables, feed documents, CSV exports."""
