"""Structured Streaming jobs: incremental order ingestion and app events."""
