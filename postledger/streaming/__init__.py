"""Structured Streaming jobs over the stream of published batches."""
