"""Structured Streaming versions of the running rating profiles."""
