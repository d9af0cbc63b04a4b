"""Structured Streaming jobs over arriving ingest requests."""
