"""Structured Streaming forms of the grouping and monitoring jobs."""
