"""Structured Streaming versions of incremental jobs."""
