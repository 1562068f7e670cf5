"""Structured Streaming jobs over the listen feed."""
