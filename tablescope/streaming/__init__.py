"""Structured Streaming jobs over landing-zone feeds."""
