"""Readers and writers for CSV extracts, Parquet, catalog tables and scratch storage."""
