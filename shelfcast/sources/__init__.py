"""Readers and writers: parquet tables, CSV files, delivered CSV lines, prediction sinks."""
