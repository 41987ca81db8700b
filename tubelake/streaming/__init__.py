"""Structured Streaming versions of page landing and extraction."""
