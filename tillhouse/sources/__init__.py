"""Readers and writers for uploaded files, staging CSV, Parquet zones and the catalog."""
