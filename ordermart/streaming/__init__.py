"""Structured Streaming versions of the pipeline and its monitoring."""
