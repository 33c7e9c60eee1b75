"""Structured Streaming jobs over the impression feed."""
