"""Readers and writers for Parquet tables, SQL databases, CSV exports and JSON ticker lists."""
