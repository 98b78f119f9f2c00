"""Structured Streaming jobs: lake ingest, live state, windowed monitors, expiry."""
