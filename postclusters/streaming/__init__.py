"""Structured Streaming jobs over the posting stream."""
