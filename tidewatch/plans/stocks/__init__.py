"""Queries on stock ticks."""
