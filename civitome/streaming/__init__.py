"""Structured Streaming versions of the jobs, each watching a directory and keeping a table up to date."""
