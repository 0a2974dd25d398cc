"""Structured Streaming jobs over the establishment change feed."""
