"""Data quality: gates that can fail a run, model tests, and source audits."""
