"""Readers and writers for Parquet stores, message topics, JDBC and JSON Lines."""
