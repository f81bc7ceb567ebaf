"""Structured Streaming versions of the pipeline over arriving order items."""
