"""Spark jobs that turn messy city and book files into ranked reports and maintained tables."""

__version__ = "0.1.0"
