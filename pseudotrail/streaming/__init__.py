"""Structured Streaming jobs over arriving cells and counts."""
