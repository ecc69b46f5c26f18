"""Tests for the civitome library."""
