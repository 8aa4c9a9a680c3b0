"""Structured Streaming jobs over event exports that arrive as files."""
