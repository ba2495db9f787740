"""Structured Streaming jobs: running monthly counts and continuous ingest."""
