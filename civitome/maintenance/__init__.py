"""Persisted tables that are updated incrementally as corrections and new batches arrive."""
