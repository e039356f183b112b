"""Structured Streaming jobs over the commentary feed."""
