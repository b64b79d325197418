"""Queries on user events."""
