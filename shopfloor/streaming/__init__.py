"""Structured Streaming jobs over files of downtime events and production runs."""
