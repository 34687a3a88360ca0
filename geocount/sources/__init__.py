"""Readers and writers: typed Parquet tables, raw check-in text, CSV reports, samples."""
