"""Composite batch jobs and reports."""
