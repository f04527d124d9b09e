"""Structured Streaming jobs that ingest feeds continuously and maintain the live tables."""
