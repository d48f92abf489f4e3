"""Structured Streaming jobs over arriving access-log fragments."""
