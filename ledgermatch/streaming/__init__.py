"""Structured Streaming jobs that keep reconciliations and indicators current."""
