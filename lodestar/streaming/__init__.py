"""Structured Streaming forms of the batch sources: JSON array files read as they land."""
