"""Generic DataFrame operators with no market-specific logic."""
