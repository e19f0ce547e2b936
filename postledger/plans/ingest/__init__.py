"""Ingest webhook posts into the raw table and audit the ingested data."""
