"""Opt-outs, suppression, erasure and pseudonymization."""
