"""Structured Streaming jobs: ingestion, backlog draining and live monitors."""
