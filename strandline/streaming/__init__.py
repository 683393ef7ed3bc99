"""Structured Streaming jobs for data that arrives over time."""
