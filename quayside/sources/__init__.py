"""Readers: Parquet and catalog tables, CSV, JDBC, JSON archives, message feeds."""
