"""Readers and writers for Parquet tables, CSV files and incrementally updated folders."""
