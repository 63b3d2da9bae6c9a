"""Readers and writers for Parquet tables, CSV and text files, and incrementally updated tables."""
