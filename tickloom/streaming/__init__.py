"""Structured Streaming jobs that incrementally update stored results and are safe to interrupt."""
