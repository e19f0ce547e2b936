"""Campaign reports."""
