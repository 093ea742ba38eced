"""Structured Streaming jobs over the answer log."""
