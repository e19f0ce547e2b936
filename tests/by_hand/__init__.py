"""Job tests on synthetic rows covering ties, nulls and boundaries, with hand-computed results."""
