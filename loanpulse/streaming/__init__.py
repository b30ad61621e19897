"""Structured Streaming jobs over extraction-ordered lending records."""
