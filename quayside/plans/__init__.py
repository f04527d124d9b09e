"""End-to-end jobs: feed ingestion, mart builds and the daily run with quality gates."""
