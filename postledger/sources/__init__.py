"""Schemas, readers, writable tables and the shared workspace directory."""
