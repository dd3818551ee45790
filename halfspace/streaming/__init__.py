"""Structured Streaming jobs that ingest, score and monitor incoming data."""
