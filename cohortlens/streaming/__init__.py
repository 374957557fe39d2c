"""Structured Streaming jobs for scoring requests."""
