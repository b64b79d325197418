"""Queries that relate searches to trading."""
