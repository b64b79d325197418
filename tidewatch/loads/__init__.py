"""Idempotent batch jobs that load and update stored tables."""
