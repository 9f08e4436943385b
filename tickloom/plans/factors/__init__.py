"""Ingest raw monthly factor return releases into one current table per market."""
