"""Structured Streaming versions of the batch loads, plus running metrics."""
