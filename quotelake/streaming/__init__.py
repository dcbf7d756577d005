"""Structured Streaming jobs: ingest, publishing and continuously maintained reports."""
