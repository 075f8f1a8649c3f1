"""Structured Streaming jobs over arriving change records and exported files."""
