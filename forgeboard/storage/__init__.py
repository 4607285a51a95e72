"""Persistent Parquet tables and batch load strategies."""
