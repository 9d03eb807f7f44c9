"""Audit jobs that detect problems in extract files, row-level data and loads."""
