"""Tarnmill: PySpark jobs that turn landed files into enriched, curated tables."""

__version__ = "0.1.0"
