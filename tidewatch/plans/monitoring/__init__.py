"""Queries that monitor stream and service health."""
