"""Readers: stored Parquet tables, landed CSV lines and files, code-list XML."""
