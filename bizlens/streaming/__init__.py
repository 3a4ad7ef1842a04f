"""Structured Streaming jobs over arriving card transactions."""
