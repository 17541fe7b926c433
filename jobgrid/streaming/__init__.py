"""Structured Streaming jobs over landing folders of pages and detail responses."""
