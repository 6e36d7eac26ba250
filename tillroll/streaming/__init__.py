"""Structured Streaming versions of the sales-line cleaning and revenue jobs."""
