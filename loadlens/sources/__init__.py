"""Readers: the project's Parquet tables and the raw build folders."""
