"""Readers and writers for input tables, CSV, Parquet and Feather files, and stored tables."""
