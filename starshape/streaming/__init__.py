"""Structured Streaming jobs over the grade fact stream."""
