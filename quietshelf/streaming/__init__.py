"""Structured Streaming jobs on the rating feed."""
