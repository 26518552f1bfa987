"""Structured Streaming jobs over arriving sales and landing files."""
