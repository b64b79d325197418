"""Queries on weather reports."""
