"""Batch and streaming analytics on stock ticks, user events, sensor readings and weather data."""

from tidewatch.rules import Rules
from tidewatch.session import build_session

__all__ = ["Rules", "build_session"]
