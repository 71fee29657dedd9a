"""Structured Streaming jobs: landing ingest, silver refinement, windows, upserts.

Every job drains what is available and stops (``availableNow``), keeps its
progress in a checkpoint folder outside the landing folder, and writes its
outputs so that a replayed micro-batch replaces, never duplicates, its rows.
"""
