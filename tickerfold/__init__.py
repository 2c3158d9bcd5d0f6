"""Fetch, load and analyse company financial data with Spark."""

__version__ = "0.1.0"
