"""Structured Streaming jobs over landing folders of daily Bronze files."""
