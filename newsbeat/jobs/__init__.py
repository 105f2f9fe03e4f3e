"""Batch jobs for landing, publishing, backfilling, merging and exporting data."""
