"""Structured Streaming jobs over a folder of landed feed files."""
