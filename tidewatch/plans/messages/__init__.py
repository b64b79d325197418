"""Queries that publish, decode, archive and audit raw messages."""
