"""Readers, raw-line parsers and restart-safe writers."""
