"""Catalog feed files, detect missing deliveries, and read file contents."""
