"""Utilities that control whether intermediate results are recomputed, cached or written to shared storage."""
