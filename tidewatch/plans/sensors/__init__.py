"""Queries on sensor readings."""
