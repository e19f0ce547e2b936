"""Building, repairing and exporting the daily table of typed events."""
