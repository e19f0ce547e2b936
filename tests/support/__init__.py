"""Test helpers. All addresses, keys and payloads built here are synthetic."""
