"""Readers and writers: Parquet tables, text files with line numbers, CSV and stored tables."""
