"""Readers for logs and course tables, and storage for job outputs."""
