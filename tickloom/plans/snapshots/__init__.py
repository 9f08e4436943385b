"""Daily risk snapshots: single-day runs, point-in-time history, and on-demand requests."""
