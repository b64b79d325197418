"""Streaming jobs and the utilities to start, supervise and replay them."""
