"""Structured Streaming jobs over the live revision feed and incoming dump files."""
