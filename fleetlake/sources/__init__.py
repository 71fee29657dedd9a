"""Readers and table operations."""
