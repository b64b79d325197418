"""Queries that combine the jobs of several streams."""
