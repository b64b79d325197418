"""Models that are trained on historical data, saved, and applied to new records."""
