"""Structured Streaming jobs: ingest fan-out and live stateful reports."""
