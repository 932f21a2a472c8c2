"""Structured Streaming versions of the landing jobs."""
