"""Restartable Structured Streaming jobs: ingest, running monitors and incremental gold."""
