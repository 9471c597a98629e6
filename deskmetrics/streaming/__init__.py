"""Structured Streaming jobs over raw tickets as they land."""
