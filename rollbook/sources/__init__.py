"""Readers and writers for the drop folder, landing folder, lakehouse tables and scratch space."""
