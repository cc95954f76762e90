"""Crash-safe write operations for Parquet tables."""
