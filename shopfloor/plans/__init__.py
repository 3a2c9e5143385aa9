"""Batch jobs that chain loading, mart building, tests and export."""
