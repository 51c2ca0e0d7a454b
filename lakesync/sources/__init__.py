"""Readers: Parquet, CSV, JSON and text files, JDBC tables and message topics."""
