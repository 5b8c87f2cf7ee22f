"""Structured Streaming jobs: incremental ingest and week counts as weeks close."""
