"""Readers and writers for Parquet tables, changelog tables and the raw topic."""
