"""Structured Streaming jobs over the sales log."""
