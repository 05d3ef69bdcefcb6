"""Structured Streaming jobs over landing directory lines."""
