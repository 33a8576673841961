"""Readers: Parquet tables, raw match file lines and saved text records."""
