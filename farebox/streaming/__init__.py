"""Structured Streaming jobs: incremental cleaning, running reports, request scoring."""
