"""Structured Streaming jobs: running aggregates and deduplication with state kept in a
checkpoint, and record ingest that keeps urls unique across restarts."""
