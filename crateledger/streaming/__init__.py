"""Structured Streaming jobs: continuous ingest and an incrementally kept
variance summary."""
