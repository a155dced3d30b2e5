"""Readers and writers for the data zones: source files, Parquet tables and their catalog entries."""
