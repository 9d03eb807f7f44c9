"""Reporting and analytics jobs for student and course data."""
