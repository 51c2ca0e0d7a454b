"""Structured Streaming jobs: topic ingest, fraud flags, auto-ingest, change-log merge."""
