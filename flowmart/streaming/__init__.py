"""Structured Streaming jobs: flow ingest, hourly attack windows, live stock levels."""
