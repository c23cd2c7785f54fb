"""Structured Streaming jobs over archived topics."""
